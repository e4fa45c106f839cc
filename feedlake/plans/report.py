"""The popularity report: categories, followers and sign-ups.

Inputs are the cleaned post, location and profile feeds with every delivered
copy kept.  The feeds are inner-joined on the post key, so a key delivered n
times in one feed and m times in the other yields n*m joined rows; counts and
medians are taken over those joined rows.

Plan shape.  No join here materialises the n*m rows.  Each side is first
reduced to (key, attribute, copies) with map-side partial aggregation, the
reduced sides are joined on the key, and the products of the copy counts are
summed per report group.  A key delivered a million times therefore costs one
row per distinct attribute value instead of a million squared, and medians are
exact, from per-value counts, rather than gathered per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions import columns as C
from feedlake.operators.aggregates import largest_by, most_frequent, weighted_lower_percentile

POST_YEARS = ("2018-01-01", "2022-12-31")   # posting-time window of the yearly report
JOIN_YEARS = ("2015-01-01", "2020-12-31")   # sign-up window of the sign-up reports


def utc_bound(text: str) -> Column:
    """A date ('YYYY-MM-DD', meaning midnight) or date-time bound as a UTC instant."""
    return C.parse_utc_timestamp(F.lit(text if len(text) > 10 else text + " 00:00:00"))


#: What the reports read of each feed.
REPORT_COLUMNS = {"pin": ["ind", "category", "poster_name", "follower_count"], "geo": ["ind", "country", "timestamp"],
                  "user": ["ind", "age", "date_joined"]}


def counted_rows(feed: DataFrame, columns: list[str]) -> DataFrame:
    """The different rows of ``columns`` (the key as bigint) and their number, ``copies``.
    Reports give the same for this as for the feed itself."""
    return (feed.select(F.col("ind").cast("long").alias("ind"), *(c for c in columns if c != "ind"))
            .groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")))


def _rows(df: DataFrame) -> Column:
    """The number of delivered rows, of a feed or of its counted rows."""
    return F.sum("copies") if "copies" in df.columns else F.count(F.lit(1))


def _copies(df: DataFrame, *attrs: Column | str, name: str) -> DataFrame:
    """(ind as bigint, attrs..., copies) over rows with a key."""
    return (df.where(F.col("ind").isNotNull())
            .groupBy(F.col("ind").cast("long").alias("ind"), *attrs)
            .agg(_rows(df).alias(name)))


def _pairs(pin_side: DataFrame, other_side: DataFrame) -> DataFrame:
    """Join two reduced sides on the key; ``_w`` is the number of joined rows."""
    return (pin_side.join(other_side, "ind")
            .withColumn("_w", F.col("_np") * F.col("_no")))


def _category_count() -> Column:
    return F.sum(F.when(F.col("category").isNotNull(), F.col("_w")).otherwise(F.lit(0))).alias("category_count")


def _in_window(col: str, lo: str, hi: str) -> Column:
    return F.col(col).between(utc_bound(lo), utc_bound(hi))


# --- posts x locations -----------------------------------------------------

def country_category_counts(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Unsorted (country, category, category_count) over the post-location join."""
    pairs = _pairs(_copies(pin, "category", name="_np"), _copies(geo, "country", name="_no"))
    return pairs.groupBy("country", "category").agg(_category_count())


def category_counts_by_country(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Posts of each category in each country; a NULL category counts 0."""
    return (country_category_counts(pin, geo)
            .orderBy(F.col("country"), F.col("category_count").desc(), F.col("category")))


def year_category_counts(pin: DataFrame, geo: DataFrame, lo: str = POST_YEARS[0],
                         hi: str = POST_YEARS[1]) -> DataFrame:
    geo_years = _copies(geo.where(_in_window("timestamp", lo, hi)),
                        C.utc_year("timestamp").alias("post_year"), name="_no")
    pairs = _pairs(_copies(pin, "category", name="_np"), geo_years)
    return pairs.groupBy("post_year", "category").agg(_category_count())


def category_counts_by_year(pin: DataFrame, geo: DataFrame, lo: str = POST_YEARS[0],
                            hi: str = POST_YEARS[1]) -> DataFrame:
    """Posts of each category per UTC posting year, posting time within [lo, hi]."""
    return (year_category_counts(pin, geo, lo, hi)
            .orderBy(F.col("post_year"), F.col("category_count").desc(), F.col("category")))


def country_poster_followers(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Unsorted (country, poster_name, follower_count): the largest follower
    count of each poster in each country, rows with a NULL in any dropped."""
    posters = (pin.where(F.col("ind").isNotNull() & F.col("poster_name").isNotNull()
                         & F.col("follower_count").isNotNull())
               .groupBy(F.col("ind").cast("long").alias("ind"), "poster_name")
               .agg(F.max("follower_count").alias("follower_count")))
    countries = (geo.where(F.col("ind").isNotNull() & F.col("country").isNotNull())
                 .select("ind", "country").distinct())
    return (posters.join(countries, "ind")
            .groupBy("country", "poster_name").agg(F.max("follower_count").alias("follower_count")))


def poster_followers_by_country(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Each poster's follower count in each country where they posted."""
    return (country_poster_followers(pin, geo)
            .orderBy(F.col("country"), F.col("follower_count").desc(), F.col("poster_name")))


def max_followers_by_country(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Largest poster follower count seen in each country."""
    return (country_poster_followers(pin, geo)
            .groupBy("country").agg(F.max("follower_count").alias("follower_count"))
            .orderBy(F.col("follower_count").desc(), F.col("country")))


# --- posts x profiles ------------------------------------------------------

def age_category_counts(pin: DataFrame, user: DataFrame) -> DataFrame:
    pairs = _pairs(_copies(pin, "category", name="_np"),
                   _copies(user, C.age_group("age").alias("age_group"), name="_no"))
    return pairs.groupBy("age_group", "category").agg(_category_count())


def category_counts_by_age_group(pin: DataFrame, user: DataFrame) -> DataFrame:
    """Posts of each category per author age group."""
    return (age_category_counts(pin, user)
            .orderBy(F.col("age_group"), F.col("category_count").desc(), F.col("category")))


def _follower_pairs(pin: DataFrame, user_side: DataFrame) -> DataFrame:
    return _pairs(_copies(pin, "follower_count", name="_np"), user_side)


def median_followers_by_age_group(pin: DataFrame, user: DataFrame) -> DataFrame:
    """Lower median follower count of joined posts per author age group
    (exact; the value at rank ceil(n/2))."""
    pairs = _follower_pairs(pin, _copies(user, C.age_group("age").alias("age_group"), name="_no"))
    return (weighted_lower_percentile(pairs, ["age_group"], "follower_count", 0.5, "_w",
                                      out="median_follower_count")
            .orderBy("age_group"))


def users_joined_by_year(user: DataFrame, lo: str = JOIN_YEARS[0], hi: str = JOIN_YEARS[1]) -> DataFrame:
    """Profile rows per UTC sign-up year (named post_year), sign-up within [lo, hi]."""
    return (user.where(_in_window("date_joined", lo, hi))
            .groupBy(C.utc_year("date_joined").alias("post_year"))
            .agg(_rows(user).alias("number_users_joined"))
            .orderBy("post_year"))


def median_followers_by_join_year(pin: DataFrame, user: DataFrame, lo: str = JOIN_YEARS[0],
                                  hi: str = JOIN_YEARS[1]) -> DataFrame:
    """Lower median follower count of joined posts per author sign-up year."""
    users = _copies(user.where(_in_window("date_joined", lo, hi)),
                    C.utc_year("date_joined").alias("post_year"), name="_no")
    pairs = _follower_pairs(pin, users)
    return (weighted_lower_percentile(pairs, ["post_year"], "follower_count", 0.5, "_w",
                                      out="median_follower_count")
            .orderBy("post_year"))


def median_followers_by_age_and_join_year(pin: DataFrame, user: DataFrame, lo: str = JOIN_YEARS[0],
                                          hi: str = JOIN_YEARS[1]) -> DataFrame:
    """Lower median follower count per author age group and sign-up year."""
    users = _copies(user.where(_in_window("date_joined", lo, hi)),
                    C.age_group("age").alias("age_group"),
                    C.utc_year("date_joined").alias("post_year"), name="_no")
    pairs = _follower_pairs(pin, users)
    return (weighted_lower_percentile(pairs, ["age_group", "post_year"], "follower_count", 0.5, "_w",
                                      out="median_follower_count")
            .orderBy("age_group", "post_year"))


def exact_median_followers_by_age_group(pin: DataFrame, user: DataFrame) -> DataFrame:
    """Exact lower median follower count per author age group."""
    return median_followers_by_age_group(pin, user)


# --- single winners ----------------------------------------------------------

def top_category_per_country(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """The most frequent category in each country (ties: smallest category)."""
    counts = country_category_counts(pin, geo).where(
        F.col("country").isNotNull() & F.col("category").isNotNull())
    return most_frequent(counts, ["country"], "category", "category_count").orderBy("country")


def top_category_per_year(pin: DataFrame, geo: DataFrame, lo: str = POST_YEARS[0],
                          hi: str = POST_YEARS[1]) -> DataFrame:
    """The most frequent category in each posting year."""
    counts = year_category_counts(pin, geo, lo, hi).where(F.col("category").isNotNull())
    return most_frequent(counts, ["post_year"], "category", "category_count").orderBy("post_year")


def top_category_per_age_group(pin: DataFrame, user: DataFrame) -> DataFrame:
    """The most frequent category in each author age group."""
    counts = age_category_counts(pin, user).where(F.col("category").isNotNull())
    return most_frequent(counts, ["age_group"], "category", "category_count").orderBy("age_group")


def top_poster_per_country(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """The poster with the most followers in each country (ties: smallest name)."""
    return (largest_by(country_poster_followers(pin, geo), ["country"], "poster_name", "follower_count")
            .select("country", "poster_name", "follower_count").orderBy("country"))


REPORTS = {
    "category_counts_by_country": (category_counts_by_country, ("pin", "geo")),
    "category_counts_by_year": (category_counts_by_year, ("pin", "geo")),
    "poster_followers_by_country": (poster_followers_by_country, ("pin", "geo")),
    "max_followers_by_country": (max_followers_by_country, ("pin", "geo")),
    "category_counts_by_age_group": (category_counts_by_age_group, ("pin", "user")),
    "median_followers_by_age_group": (median_followers_by_age_group, ("pin", "user")),
    "users_joined_by_year": (users_joined_by_year, ("user",)),
    "median_followers_by_join_year": (median_followers_by_join_year, ("pin", "user")),
    "median_followers_by_age_and_join_year": (median_followers_by_age_and_join_year, ("pin", "user")),
}
