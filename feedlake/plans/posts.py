"""One row per post: the merged post table, the enriched post view and the
reports built on them.

Every post key may be delivered many times per feed.  The merged and enriched
views keep, per feed and key, the delivery with the greatest message offset
(then partition), so their reports count posts, not deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions import columns as C
from feedlake.operators.aggregates import weighted_lower_percentiles
from feedlake.operators.keyed import latest_per_key
from feedlake.operators.windows import top_k_per_group

# Order that decides which delivery of a key is the latest.
DELIVERY_ORDER = ["message_offset", "topic_partition", "topic"]
MESSAGE_COLUMNS = ["topic", "topic_partition", "message_offset"]


def latest_deliveries(cleaned: DataFrame, columns: list[str]) -> DataFrame:
    """Per non-NULL ind (as bigint), the ``columns`` of its latest delivery.
    ``cleaned`` must carry the message columns."""
    df = cleaned.withColumn("ind", F.col("ind").cast("long"))
    return latest_per_key(df, "ind", DELIVERY_ORDER, ["ind", *columns])


# Cleaned columns of each feed that the enriched post is built from.
ENRICHED_SOURCES = {
    "pin": ["ind", "title", "category", "poster_name", "follower_count"],
    "geo": ["ind", "country", "timestamp", "coordinates"],
    "user": ["ind", "user_name", "age", "date_joined"],
}


def enriched_posts(pin: DataFrame, geo: DataFrame, user: DataFrame) -> DataFrame:
    """One wide row per post key present in all three feeds, from the latest
    delivery in each.  The three reductions all partition by ind, so the two
    joins need no further shuffle."""
    p = latest_deliveries(pin, ["title", "category", "poster_name", "follower_count"])
    g = latest_deliveries(geo, ["country", "timestamp", "coordinates"])
    u = latest_deliveries(user, ["user_name", "age", "date_joined"])
    return (p.join(g, "ind").join(u, "ind")
            .select("ind", "title", "category", "poster_name", "follower_count", "country",
                    F.col("timestamp").alias("post_time"),
                    F.col("coordinates").getItem(0).alias("latitude"),
                    F.col("coordinates").getItem(1).alias("longitude"),
                    "user_name", "age", "date_joined"))


def tag_counts(merged: DataFrame) -> DataFrame:
    """Posts per tag: tag lists split at commas, pieces trimmed of spaces,
    empty pieces dropped; a post counts once per tag."""
    tags = (merged.where(F.col("tag_list").isNotNull())
            .select("ind", F.explode(F.split("tag_list", ",", -1)).alias("tag"))
            .select("ind", F.trim("tag").alias("tag"))
            .where(F.col("tag") != ""))
    return (tags.distinct()                              # one row per (post, tag)
            .groupBy("tag").agg(F.count(F.lit(1)).alias("posts"))
            .orderBy(F.col("posts").desc(), "tag"))


def related_tags(merged: DataFrame, k: int = 10) -> DataFrame:
    """For each tag, the ``k`` tags that share most posts with it (ties: smaller tag
    first), ranked from 1.

    Tags are split as in :func:`tag_counts`.  Each pair of a post's tags is counted
    once, in sorted order, and read in both directions only after counting, when a
    pair is one row however many posts share it.
    """
    pieces = F.transform(F.split("tag_list", ",", -1), F.trim)
    tags = F.array_sort(F.array_distinct(F.filter(pieces, lambda t: t != "")))
    firsts = merged.select(tags.alias("_tags")).select("_tags", F.posexplode("_tags").alias("_at", "tag"))
    rest = F.filter("_tags", lambda t, i: i > F.col("_at"))
    pairs = (firsts.select("tag", F.explode(rest).alias("related_tag"))
             .groupBy("tag", "related_tag").agg(F.count(F.lit(1)).alias("shared_posts")))
    ways = F.array(F.struct("tag", "related_tag"),
                   F.struct(F.col("related_tag").alias("tag"), F.col("tag").alias("related_tag")))
    both = pairs.select(F.inline(ways), "shared_posts")
    top = top_k_per_group(both, ["tag"], [F.col("shared_posts").desc(), F.col("related_tag")], k)
    return top.select("tag", "rank", "related_tag", "shared_posts").orderBy("tag", "rank")


def _monthly(enriched: DataFrame, attr: str) -> DataFrame:
    return (enriched.where(F.col("post_time").isNotNull())
            .groupBy(C.utc_month_start("post_time").alias("month_start"), attr)
            .agg(F.count(F.lit(1)).alias("posts"))
            .orderBy("month_start", attr))


def monthly_posts_by_category(enriched: DataFrame) -> DataFrame:
    """Posts per UTC posting month and category."""
    return _monthly(enriched, "category")


def monthly_posts_by_country(enriched: DataFrame) -> DataFrame:
    """Posts per UTC posting month and country."""
    return _monthly(enriched, "country")


def location_grid_counts(enriched: DataFrame) -> DataFrame:
    """Posts per one-degree cell (floor of latitude and longitude)."""
    return (enriched.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .groupBy(F.floor("latitude").cast("int").alias("lat_cell"),
                     F.floor("longitude").cast("int").alias("lon_cell"))
            .agg(F.count(F.lit(1)).alias("posts"))
            .orderBy("lat_cell", "lon_cell"))


def follower_percentiles_by_country(enriched: DataFrame, accuracy: int = 10000, exact: bool = False) -> DataFrame:
    """Follower quartiles and 90th percentile per country.  By default from
    Spark's quantile sketch (rank error within n/accuracy; each value is one of
    the country's values); with ``exact`` the values at rank ceil(q*n), all
    four from one pass over per-(country, value) counts."""
    rows = enriched.where(F.col("country").isNotNull() & F.col("follower_count").isNotNull())
    names = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
    if exact:
        return (weighted_lower_percentiles(rows, ["country"], "follower_count", names, count="posts")
                .select("country", "posts", *names).orderBy("country"))
    q = F.percentile_approx("follower_count", list(names.values()), accuracy)
    return (rows
            .groupBy("country")
            .agg(F.count(F.lit(1)).alias("posts"), q.alias("_q"))
            .select("country", "posts", *[F.col("_q").getItem(i).alias(n)
                                          for i, n in enumerate(["p25", "p50", "p75", "p90"])])
            .orderBy("country"))


def approx_distinct_posters_by_country(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct poster names per country."""
    return (enriched.where(F.col("country").isNotNull() & F.col("poster_name").isNotNull())
            .groupBy("country")
            .agg(F.approx_count_distinct("poster_name", rsd).cast("double").alias("posters_estimate"))
            .orderBy("country"))


def active_posters_by_year(enriched: DataFrame) -> DataFrame:
    """Distinct posters and posts per UTC posting year."""
    return (enriched.where(F.col("post_time").isNotNull() & F.col("poster_name").isNotNull())
            .groupBy(C.utc_year("post_time").alias("post_year"))
            .agg(F.count_distinct("poster_name").alias("posters"), F.count(F.lit(1)).alias("posts"))
            .orderBy("post_year"))


def top_posters_by_posts(merged: DataFrame, k: int = 100) -> DataFrame:
    """The k posters with the most posts (ties: smaller name first), ranked
    from 1.  The top-k is taken per partition before one small final sort."""
    counts = (merged.where(F.col("poster_name").isNotNull())
              .groupBy("poster_name").agg(F.count(F.lit(1)).alias("posts")))
    top = counts.orderBy(F.col("posts").desc(), F.col("poster_name")).limit(k)
    w = Window.orderBy(F.col("posts").desc(), F.col("poster_name"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "poster_name", "posts").orderBy("rank")


def poster_activity_summary(enriched: DataFrame) -> DataFrame:
    """Per poster: posts, distinct countries, first and last post time and the
    largest follower count."""
    return (enriched.where(F.col("poster_name").isNotNull())
            .groupBy("poster_name")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count_distinct("country").alias("countries"),
                 F.min("post_time").alias("first_post"),
                 F.max("post_time").alias("last_post"),
                 F.max("follower_count").alias("max_followers"))
            .orderBy("poster_name"))


def posts_before_join(enriched: DataFrame) -> DataFrame:
    """Posts dated before their author's sign-up, with the lead in whole seconds."""
    lead = F.floor((F.unix_micros("date_joined") - F.unix_micros("post_time")) / F.lit(1_000_000))
    return (enriched.where(F.col("post_time") < F.col("date_joined"))
            .select("ind", "post_time", "date_joined", lead.cast("long").alias("lead_seconds"))
            .orderBy("ind"))


def distinct_users_joined_by_year(user: DataFrame, lo: str = "2015-01-01", hi: str = "2020-12-31") -> DataFrame:
    """Distinct people, a person being a (user_name, date_joined) pair, per
    UTC sign-up year within [lo, hi]."""
    from feedlake.plans.report import utc_bound
    people = (user.where(F.col("user_name").isNotNull()
                         & F.col("date_joined").between(utc_bound(lo), utc_bound(hi)))
              .select("user_name", "date_joined").distinct())
    return (people.groupBy(C.utc_year("date_joined").alias("post_year"))
            .agg(F.count(F.lit(1)).alias("users_joined"))
            .orderBy("post_year"))


def category_share_trend(enriched: DataFrame) -> DataFrame:
    """Month-over-month change of each category's share of a country's posts.

    Per (country, month_start, category) with posts: posts, share of the
    country's posts that month, the share in the calendar month before (0 when
    the country posted that month but not in this category, NULL when it did
    not post at all) and the change.  Rows with NULL post_time, country or
    category are left out.  Everything after the first aggregation works on
    per-(country, month) totals, which grow with the calendar, not the data.
    """
    rows = enriched.where(F.col("post_time").isNotNull() & F.col("country").isNotNull()
                          & F.col("category").isNotNull())
    counts = rows.groupBy("country", C.utc_month_start("post_time").alias("month_start"), "category") \
        .agg(F.count(F.lit(1)).alias("posts"))
    totals = counts.groupBy("country", "month_start").agg(F.sum("posts").alias("_total"))
    prev_totals = totals.select("country", F.add_months("month_start", 1).alias("month_start"),
                                F.col("_total").alias("_prev_total"))
    prev_counts = counts.select("country", F.add_months("month_start", 1).alias("month_start"), "category",
                                F.col("posts").alias("_prev_posts"))
    share = F.col("posts") / F.col("_total")
    prev_share = F.when(F.col("_prev_total").isNotNull(),
                        F.coalesce(F.col("_prev_posts"), F.lit(0)) / F.col("_prev_total"))
    return (counts.join(totals, ["country", "month_start"])
            .join(prev_totals, ["country", "month_start"], "left")
            .join(prev_counts, ["country", "month_start", "category"], "left")
            .select("country", "month_start", "category", "posts", share.alias("share"),
                    prev_share.alias("previous_share"), (share - prev_share).alias("share_change"))
            .orderBy("country", "month_start", "category"))


def poster_country_reach_trend(enriched: DataFrame) -> DataFrame:
    """Per poster and UTC posting month: posts, countries reached and the
    countries reached for the first time that month.

    A steady count of new countries after a poster's first months shows that
    the location feed keeps attributing their posts to new places.  Rows with
    NULL poster, post time or country are left out.  Everything is
    aggregation: (poster, month, country) first, partially aggregated before
    its shuffle, so a poster with a third of all posts is reduced to one row
    per month and country before any single task sees it.
    """
    rows = enriched.where(F.col("poster_name").isNotNull() & F.col("post_time").isNotNull()
                          & F.col("country").isNotNull())
    cells = (rows.groupBy("poster_name", C.utc_month_start("post_time").alias("month_start"), "country")
             .agg(F.count(F.lit(1)).alias("_posts")))
    first_month = (cells.groupBy("poster_name", "country")
                   .agg(F.min("month_start").alias("month_start"))
                   .groupBy("poster_name", "month_start")
                   .agg(F.count(F.lit(1)).alias("new_countries")))
    monthly = (cells.groupBy("poster_name", "month_start")
               .agg(F.sum("_posts").alias("posts"), F.count(F.lit(1)).alias("countries")))
    return (monthly.join(first_month, ["poster_name", "month_start"], "left")
            .select("poster_name", "month_start", "posts", "countries",
                    F.coalesce("new_countries", F.lit(0)).cast("long").alias("new_countries"))
            .orderBy("poster_name", "month_start"))


def poster_follower_trend(enriched: DataFrame) -> DataFrame:
    """Per poster and UTC posting month: posts, smallest and largest follower
    count of the month's posts, to follow a poster's audience over time
    rather than one snapshot.  Rows with NULL poster, post time or follower
    count are left out.  One partially aggregated grouping, so a poster with a
    third of all posts is reduced per map task before its shuffle."""
    rows = enriched.where(F.col("poster_name").isNotNull() & F.col("post_time").isNotNull()
                          & F.col("follower_count").isNotNull())
    return (rows.groupBy("poster_name", C.utc_month_start("post_time").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.min("follower_count").alias("min_followers"),
                 F.max("follower_count").alias("max_followers"))
            .orderBy("poster_name", "month_start"))


def signup_cohort_retention(enriched: DataFrame) -> DataFrame:
    """How many of the people who signed up in a year post in that and each later year.

    A person is a (user_name, date_joined) pair; rows that lack either are left out.
    A post counts as activity unless it has no time or is older than the sign-up.
    Posts are first reduced to one row per person and year, with partial aggregation,
    so a prolific person weighs no more than others afterwards.
    """
    active = F.col("post_time") >= F.col("date_joined")
    joined = C.utc_year("date_joined")
    years = (enriched.where(F.col("user_name").isNotNull() & F.col("date_joined").isNotNull())
             .groupBy("user_name", "date_joined", joined.alias("join_year"),
                      F.when(active, C.utc_year("post_time") - joined).alias("years_since_join"))
             .agg(F.count(F.lit(1)).alias("_posts")))
    cohorts = (years.select("user_name", "date_joined", "join_year").distinct()
               .groupBy("join_year").agg(F.count(F.lit(1)).alias("cohort_people")))
    activity = (years.where(F.col("years_since_join").isNotNull())
                .groupBy("join_year", "years_since_join")
                .agg(F.count(F.lit(1)).alias("active_people"), F.sum("_posts").alias("posts")))
    return (activity.join(cohorts, "join_year")
            .select("join_year", "years_since_join", "cohort_people", "active_people", "posts",
                    (F.col("active_people") / F.col("cohort_people")).alias("retention"))
            .orderBy("join_year", "years_since_join"))
