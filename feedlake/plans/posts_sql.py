"""DuckDB statements of the per-post queries (merged and enriched views),
used by the tests as a second engine's answer."""

from feedlake.plans.cleaned_sql import ALL_FEEDS_CTE

_LATEST = ("SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ind ORDER BY message_offset DESC, "
           "topic_partition DESC, topic DESC) AS rn FROM {t} WHERE ind IS NOT NULL) WHERE rn = 1")

MERGED_CTE = ALL_FEEDS_CTE + ", merged AS (" + _LATEST.format(t="pin") + ")"

ENRICHED_CTE = (MERGED_CTE + ", lg AS (" + _LATEST.format(t="geo") + "), lu AS (" + _LATEST.format(t="usr") + ")"
                ", enriched AS (SELECT CAST(p.ind AS BIGINT) AS ind, p.title, p.category, p.poster_name, "
                "p.follower_count, g.country, g.timestamp AS post_time, g.latitude, g.longitude, u.user_name, "
                "u.age, u.date_joined FROM merged p JOIN lg g ON p.ind = g.ind JOIN lu u ON p.ind = u.ind)")

POSTS_TABLE_MERGE = MERGED_CTE + """
SELECT ind, unique_id, title, description, follower_count, poster_name, tag_list, is_image_or_video,
       image_src, save_location, category FROM merged ORDER BY ind
"""

TAG_COUNTS = MERGED_CTE + """
, tags AS (SELECT DISTINCT ind, trim(t, ' ') AS tag FROM merged, unnest(string_split(tag_list, ',')) AS s(t)
           WHERE tag_list IS NOT NULL)
SELECT tag, CAST(count(*) AS BIGINT) AS posts FROM tags WHERE tag <> '' GROUP BY tag ORDER BY posts DESC, tag
"""

TOP_POSTERS_BY_POSTS = MERGED_CTE + """
, c AS (SELECT poster_name, CAST(count(*) AS BIGINT) AS posts FROM merged WHERE poster_name IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY posts DESC, poster_name) AS INTEGER) AS rank, poster_name, posts FROM c)
SELECT * FROM r WHERE rank <= 100 ORDER BY rank
"""

MONTHLY_POSTS_BY_CATEGORY = ENRICHED_CTE + """
SELECT CAST(date_trunc('month', post_time) AS DATE) AS month_start, category, CAST(count(*) AS BIGINT) AS posts
FROM enriched WHERE post_time IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

MONTHLY_POSTS_BY_COUNTRY = ENRICHED_CTE + """
SELECT CAST(date_trunc('month', post_time) AS DATE) AS month_start, country, CAST(count(*) AS BIGINT) AS posts
FROM enriched WHERE post_time IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

LOCATION_GRID_COUNTS = ENRICHED_CTE + """
SELECT CAST(floor(latitude) AS INTEGER) AS lat_cell, CAST(floor(longitude) AS INTEGER) AS lon_cell,
       CAST(count(*) AS BIGINT) AS posts
FROM enriched WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

ACTIVE_POSTERS_BY_YEAR = ENRICHED_CTE + """
SELECT CAST(year(post_time) AS INTEGER) AS post_year, CAST(count(DISTINCT poster_name) AS BIGINT) AS posters,
       CAST(count(*) AS BIGINT) AS posts
FROM enriched WHERE post_time IS NOT NULL AND poster_name IS NOT NULL GROUP BY 1 ORDER BY 1
"""

POSTER_ACTIVITY_SUMMARY = ENRICHED_CTE + """
SELECT poster_name, CAST(count(*) AS BIGINT) AS posts, CAST(count(DISTINCT country) AS BIGINT) AS countries,
       min(post_time) AS first_post, max(post_time) AS last_post, max(follower_count) AS max_followers
FROM enriched WHERE poster_name IS NOT NULL GROUP BY 1 ORDER BY 1
"""

POSTS_BEFORE_JOIN = ENRICHED_CTE + """
SELECT ind, post_time, date_joined,
       CAST(floor((epoch_us(date_joined) - epoch_us(post_time)) / 1000000.0) AS BIGINT) AS lead_seconds
FROM enriched WHERE post_time < date_joined ORDER BY ind
"""

DISTINCT_USERS_JOINED_BY_YEAR = ALL_FEEDS_CTE + """
, people AS (SELECT DISTINCT user_name, date_joined FROM usr
             WHERE user_name IS NOT NULL
               AND date_joined BETWEEN TIMESTAMP '2015-01-01 00:00:00' AND TIMESTAMP '2020-12-31 00:00:00')
SELECT CAST(year(date_joined) AS INTEGER) AS post_year, CAST(count(*) AS BIGINT) AS users_joined
FROM people GROUP BY 1 ORDER BY 1
"""

ENRICHED_POSTS = ENRICHED_CTE + " SELECT * FROM enriched ORDER BY ind"

CATEGORY_SHARE_TREND = ENRICHED_CTE + """
, c AS (SELECT country, CAST(date_trunc('month', post_time) AS DATE) AS month_start, category,
               CAST(count(*) AS BIGINT) AS posts
        FROM enriched WHERE post_time IS NOT NULL AND country IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2, 3),
t AS (SELECT country, month_start, sum(posts) AS total FROM c GROUP BY 1, 2)
SELECT c.country, c.month_start, c.category, c.posts, c.posts / t.total AS share,
       CASE WHEN pt.total IS NOT NULL THEN coalesce(pc.posts, 0) / pt.total END AS previous_share,
       c.posts / t.total - CASE WHEN pt.total IS NOT NULL THEN coalesce(pc.posts, 0) / pt.total END AS share_change
FROM c JOIN t USING (country, month_start)
LEFT JOIN t AS pt ON pt.country = c.country AND pt.month_start + INTERVAL 1 MONTH = c.month_start
LEFT JOIN c AS pc ON pc.country = c.country AND pc.category = c.category AND pc.month_start + INTERVAL 1 MONTH = c.month_start
ORDER BY 1, 2, 3
"""

POSTER_COUNTRY_REACH_TREND = ENRICHED_CTE + """
, c AS (SELECT DISTINCT poster_name, CAST(date_trunc('month', post_time) AS DATE) AS month_start, country, ind
        FROM enriched WHERE poster_name IS NOT NULL AND post_time IS NOT NULL AND country IS NOT NULL),
f AS (SELECT poster_name, country, min(month_start) AS first_month FROM c GROUP BY 1, 2)
SELECT poster_name, month_start, CAST(count(*) AS BIGINT) AS posts, CAST(count(DISTINCT country) AS BIGINT) AS countries,
       CAST((SELECT count(*) FROM f WHERE f.poster_name = m.poster_name AND f.first_month = m.month_start) AS BIGINT)
         AS new_countries
FROM c AS m GROUP BY 1, 2 ORDER BY 1, 2
"""

POSTER_FOLLOWER_TREND = ENRICHED_CTE + """
SELECT poster_name, CAST(date_trunc('month', post_time) AS DATE) AS month_start, CAST(count(*) AS BIGINT) AS posts,
       min(follower_count) AS min_followers, max(follower_count) AS max_followers
FROM enriched WHERE poster_name IS NOT NULL AND post_time IS NOT NULL AND follower_count IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

RELATED_TAGS = MERGED_CTE + """
, tags AS (SELECT DISTINCT ind, trim(t, ' ') AS tag FROM merged, unnest(string_split(tag_list, ',')) AS s(t)
           WHERE tag_list IS NOT NULL AND trim(t, ' ') <> ''),
pairs AS (SELECT a.tag, b.tag AS related_tag, CAST(count(*) AS BIGINT) AS shared_posts
          FROM tags a JOIN tags b ON a.ind = b.ind AND a.tag <> b.tag GROUP BY 1, 2),
ranked AS (SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY shared_posts DESC, related_tag) AS INTEGER)
                  AS rank, related_tag, shared_posts FROM pairs)
SELECT * FROM ranked WHERE rank <= 10 ORDER BY tag, rank
"""

SIGNUP_COHORT_RETENTION = ENRICHED_CTE + """
, people AS (SELECT *, year(date_joined) AS join_year FROM enriched
             WHERE user_name IS NOT NULL AND date_joined IS NOT NULL),
cohorts AS (SELECT join_year, count(DISTINCT (user_name, date_joined)) AS cohort_people FROM people GROUP BY 1),
activity AS (SELECT join_year, year(post_time) - join_year AS years_since_join,
                    count(DISTINCT (user_name, date_joined)) AS active_people, count(*) AS posts
             FROM people WHERE post_time >= date_joined GROUP BY 1, 2)
SELECT CAST(join_year AS INTEGER) AS join_year, CAST(years_since_join AS INTEGER) AS years_since_join,
       CAST(cohort_people AS BIGINT) AS cohort_people, CAST(active_people AS BIGINT) AS active_people,
       CAST(posts AS BIGINT) AS posts, active_people / cohort_people AS retention
FROM activity JOIN cohorts USING (join_year) ORDER BY 1, 2
"""
