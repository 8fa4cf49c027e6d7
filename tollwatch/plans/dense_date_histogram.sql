-- Archived calls per 30-minute bucket (the automatic interval for the range).
WITH archive AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT c.*, CAST(ingest_timestamp AS DATE) AS day,
           row_number() OVER (PARTITION BY CAST(ingest_timestamp AS DATE), xdrid
                              ORDER BY ingest_timestamp DESC, kafka_timestamp DESC) AS rn
    FROM call_records c
    WHERE xdrid IS NOT NULL AND ingest_timestamp IS NOT NULL) WHERE rn = 1
),
grid AS (
  SELECT make_timestamp(b * 1800000000) AS bucket_start
  FROM range(epoch_us(TIMESTAMPTZ '2026-03-24 00:00:00+00') // 1800000000,
             epoch_us(TIMESTAMPTZ '2026-03-31 23:59:59.999+00') // 1800000000 + 1) AS t(b)
),
agg AS (SELECT make_timestamp(epoch_us(ingest_timestamp) // 1800000000 * 1800000000) AS bucket_start, count(*) AS calls FROM archive WHERE ingest_timestamp BETWEEN TIMESTAMPTZ '2026-03-24 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59.999+00' GROUP BY 1)
SELECT g.bucket_start, CAST(1800 AS BIGINT) AS interval_seconds, coalesce(a.calls, 0) AS calls
FROM grid g LEFT JOIN agg a USING (bucket_start)
