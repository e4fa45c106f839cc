"""DuckDB statements of the report queries, used by the tests as a second
engine's answer.  Each is self-contained over the raw ``topic_archive`` table."""

from feedlake.plans.cleaned_sql import AGE_GROUP, ALL_FEEDS_CTE

_LOWER_MEDIAN = """
, ranked AS (
  SELECT {keys}, follower_count,
         row_number() OVER (PARTITION BY {keys} ORDER BY follower_count) AS rn,
         count(follower_count) OVER (PARTITION BY {keys}) AS n
  FROM joined)
SELECT {keys}, CAST(max(CASE WHEN follower_count IS NOT NULL AND rn = CAST(ceil(n / 2.0) AS BIGINT)
                             THEN follower_count END) AS INTEGER) AS median_follower_count
FROM ranked GROUP BY {keys} ORDER BY {keys}
"""

_JOIN_WINDOW = "u.date_joined BETWEEN TIMESTAMP '2015-01-01 00:00:00' AND TIMESTAMP '2020-12-31 00:00:00'"

CATEGORY_COUNTS_BY_COUNTRY = ALL_FEEDS_CTE + """
SELECT g.country, p.category, CAST(count(p.category) AS BIGINT) AS category_count
FROM pin p JOIN geo g ON p.ind = g.ind
GROUP BY g.country, p.category
ORDER BY g.country NULLS FIRST, category_count DESC, p.category NULLS FIRST
"""

CATEGORY_COUNTS_BY_YEAR = ALL_FEEDS_CTE + """
SELECT CAST(year(g.timestamp) AS INTEGER) AS post_year, p.category, CAST(count(p.category) AS BIGINT) AS category_count
FROM pin p JOIN geo g ON p.ind = g.ind
WHERE g.timestamp BETWEEN TIMESTAMP '2018-01-01 00:00:00' AND TIMESTAMP '2022-12-31 00:00:00'
GROUP BY 1, 2 ORDER BY 1, 3 DESC, 2 NULLS FIRST
"""

POSTER_FOLLOWERS_BY_COUNTRY = ALL_FEEDS_CTE + """
SELECT g.country, p.poster_name, max(p.follower_count) AS follower_count
FROM pin p JOIN geo g ON p.ind = g.ind
WHERE g.country IS NOT NULL AND p.poster_name IS NOT NULL AND p.follower_count IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 3 DESC, 2
"""

MAX_FOLLOWERS_BY_COUNTRY = ALL_FEEDS_CTE + """
SELECT g.country, max(p.follower_count) AS follower_count
FROM pin p JOIN geo g ON p.ind = g.ind
WHERE g.country IS NOT NULL AND p.poster_name IS NOT NULL AND p.follower_count IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1
"""

CATEGORY_COUNTS_BY_AGE_GROUP = ALL_FEEDS_CTE + f"""
SELECT {AGE_GROUP.replace('age', 'u.age')} AS age_group, p.category, CAST(count(p.category) AS BIGINT) AS category_count
FROM pin p JOIN usr u ON p.ind = u.ind
GROUP BY 1, 2 ORDER BY 1, 3 DESC, 2 NULLS FIRST
"""

MEDIAN_FOLLOWERS_BY_AGE_GROUP = ALL_FEEDS_CTE + f"""
, joined AS (SELECT {AGE_GROUP.replace('age', 'u.age')} AS age_group, p.follower_count
             FROM pin p JOIN usr u ON p.ind = u.ind)
""" + _LOWER_MEDIAN.format(keys="age_group")

USERS_JOINED_BY_YEAR = ALL_FEEDS_CTE + f"""
SELECT CAST(year(u.date_joined) AS INTEGER) AS post_year, CAST(count(*) AS BIGINT) AS number_users_joined
FROM usr u WHERE {_JOIN_WINDOW}
GROUP BY 1 ORDER BY 1
"""

MEDIAN_FOLLOWERS_BY_JOIN_YEAR = ALL_FEEDS_CTE + f"""
, joined AS (SELECT CAST(year(u.date_joined) AS INTEGER) AS post_year, p.follower_count
             FROM pin p JOIN usr u ON p.ind = u.ind WHERE {_JOIN_WINDOW})
""" + _LOWER_MEDIAN.format(keys="post_year")

MEDIAN_FOLLOWERS_BY_AGE_AND_JOIN_YEAR = ALL_FEEDS_CTE + f"""
, joined AS (SELECT {AGE_GROUP.replace('age', 'u.age')} AS age_group,
                    CAST(year(u.date_joined) AS INTEGER) AS post_year, p.follower_count
             FROM pin p JOIN usr u ON p.ind = u.ind WHERE {_JOIN_WINDOW})
""" + _LOWER_MEDIAN.format(keys="age_group, post_year")

EXACT_MEDIAN_FOLLOWERS_BY_AGE_GROUP = MEDIAN_FOLLOWERS_BY_AGE_GROUP

_TOP = """
, counts AS ({counts}),
best AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY category_count DESC, category) AS rn FROM counts)
SELECT {key}, category, category_count FROM best WHERE rn = 1 ORDER BY {key}
"""

TOP_CATEGORY_PER_COUNTRY = ALL_FEEDS_CTE + _TOP.format(key="country", counts="""
  SELECT g.country, p.category, CAST(count(*) AS BIGINT) AS category_count
  FROM pin p JOIN geo g ON p.ind = g.ind
  WHERE g.country IS NOT NULL AND p.category IS NOT NULL GROUP BY 1, 2""")

TOP_CATEGORY_PER_YEAR = ALL_FEEDS_CTE + _TOP.format(key="post_year", counts="""
  SELECT CAST(year(g.timestamp) AS INTEGER) AS post_year, p.category, CAST(count(*) AS BIGINT) AS category_count
  FROM pin p JOIN geo g ON p.ind = g.ind
  WHERE g.timestamp BETWEEN TIMESTAMP '2018-01-01 00:00:00' AND TIMESTAMP '2022-12-31 00:00:00'
    AND p.category IS NOT NULL GROUP BY 1, 2""")

TOP_CATEGORY_PER_AGE_GROUP = ALL_FEEDS_CTE + _TOP.format(key="age_group", counts=f"""
  SELECT {AGE_GROUP.replace('age', 'u.age')} AS age_group, p.category, CAST(count(*) AS BIGINT) AS category_count
  FROM pin p JOIN usr u ON p.ind = u.ind WHERE p.category IS NOT NULL GROUP BY 1, 2""")

TOP_POSTER_PER_COUNTRY = ALL_FEEDS_CTE + """
, pf AS (SELECT g.country, p.poster_name, max(p.follower_count) AS follower_count
         FROM pin p JOIN geo g ON p.ind = g.ind
         WHERE g.country IS NOT NULL AND p.poster_name IS NOT NULL AND p.follower_count IS NOT NULL GROUP BY 1, 2),
best AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY follower_count DESC, poster_name) AS rn FROM pf)
SELECT country, poster_name, follower_count FROM best WHERE rn = 1 ORDER BY country
"""
