"""DuckDB statements of the stream-record analytics, used by the tests as a
second engine's answer."""

SHARD_LOAD_BY_STREAM = """
SELECT stream, shardId, CAST(count(*) AS BIGINT) AS records, CAST(sum(octet_length(data)) AS BIGINT) AS data_bytes,
       min(approximateArrivalTimestamp) AS first_arrival, max(approximateArrivalTimestamp) AS last_arrival
FROM stream_records GROUP BY 1, 2 ORDER BY 1, 2
"""

HOT_PARTITION_KEYS = """
WITH c AS (SELECT stream, partitionKey, CAST(count(*) AS BIGINT) AS records FROM stream_records GROUP BY 1, 2),
t AS (SELECT stream, count(*) AS total FROM stream_records GROUP BY 1),
r AS (SELECT c.*, CAST(row_number() OVER (PARTITION BY c.stream ORDER BY records DESC, partitionKey) AS INTEGER) AS rank,
             records / t.total AS share FROM c JOIN t USING (stream))
SELECT stream, rank, partitionKey, records, share FROM r WHERE rank <= 10 ORDER BY 1, 2
"""

STREAM_RETRY_DUPLICATES = """
WITH r AS (SELECT DISTINCT stream, partitionKey, data, shardId, sequenceNumber, approximateArrivalTimestamp
           FROM stream_records),
g AS (SELECT stream, partitionKey, count(*) AS copies, min(lpad(sequenceNumber, 128, '0')) AS k,
             min(approximateArrivalTimestamp) AS first_arrival, max(approximateArrivalTimestamp) AS last_arrival
      FROM r GROUP BY stream, partitionKey, data)
SELECT stream, partitionKey, ltrim(k, '0') AS first_sequence, CAST(copies AS BIGINT) AS copies,
       first_arrival, last_arrival FROM g WHERE copies >= 2 ORDER BY 1, 2, 3
"""

STREAM_LATE_RECORDS = """
WITH r AS (SELECT stream, shardId, sequenceNumber, min(approximateArrivalTimestamp) AS arrival
           FROM stream_records GROUP BY 1, 2, 3),
s AS (SELECT *, max(arrival) OVER (PARTITION BY stream, shardId ORDER BY lpad(sequenceNumber, 128, '0')
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM r)
SELECT stream, shardId, sequenceNumber, arrival AS approximateArrivalTimestamp,
       CAST(floor((epoch_us(latest) - epoch_us(arrival)) / 1000.0) AS BIGINT) AS behind_ms
FROM s WHERE arrival < latest ORDER BY 1, 2, 3
"""

STREAM_DAILY_VOLUME = """
SELECT stream, CAST(approximateArrivalTimestamp AS DATE) AS arrival_date, CAST(count(*) AS BIGINT) AS records,
       CAST(sum(octet_length(data)) AS BIGINT) AS data_bytes, CAST(count(DISTINCT partitionKey) AS BIGINT) AS distinct_keys
FROM stream_records GROUP BY 1, 2 ORDER BY 1, 2
"""

UNUSABLE_SHARE_BY_HOUR = """
WITH r AS (SELECT stream, date_trunc('hour', approximateArrivalTimestamp) AS hour_start,
                  CASE WHEN octet_length(data) = 0 OR NOT json_valid(TRY(decode(data))) THEN NULL
                       ELSE TRY(decode(data)) END AS v FROM stream_records),
k AS (SELECT *, CASE WHEN v IS NULL OR json_type(v) <> 'OBJECT' THEN 1
                     WHEN coalesce(json_type(v, CASE WHEN ends_with(stream, '-pin') THEN '$.index' ELSE '$.ind' END), '')
                          NOT IN ('BIGINT', 'UBIGINT')
                       OR TRY_CAST(json_extract(v, CASE WHEN ends_with(stream, '-pin') THEN '$.index' ELSE '$.ind' END)
                                   AS BIGINT) IS NULL THEN 1 ELSE 0 END AS bad FROM r)
SELECT stream, hour_start, CAST(count(*) AS BIGINT) AS records, CAST(sum(bad) AS BIGINT) AS unusable,
       sum(bad) / count(*) AS unusable_share
FROM k GROUP BY 1, 2 ORDER BY 1, 2
"""
