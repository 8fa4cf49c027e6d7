-- Hourly calls, total and mean value and duration of archived calls.
WITH archive AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT c.*, CAST(ingest_timestamp AS DATE) AS day,
           row_number() OVER (PARTITION BY CAST(ingest_timestamp AS DATE), xdrid
                              ORDER BY ingest_timestamp DESC, kafka_timestamp DESC,
                                       -- equal times: the greatest carried columns, NULL lowest
                                       val_euro DESC NULLS LAST,
                                       duration DESC NULLS LAST) AS rn
    FROM call_records c
    WHERE xdrid IS NOT NULL AND ingest_timestamp IS NOT NULL) WHERE rn = 1
),
grid AS (
  SELECT make_timestamp(b * 3600000000) AS bucket_start
  FROM range(epoch_us(TIMESTAMPTZ '2026-03-24 00:00:00+00') // 3600000000,
             epoch_us(TIMESTAMPTZ '2026-03-31 23:59:59.999+00') // 3600000000 + 1) AS t(b)
),
agg AS (
  SELECT make_timestamp(epoch_us(ingest_timestamp) // 3600000000 * 3600000000) AS bucket_start, count(*) AS calls, sum(val_euro) AS sv, avg(val_euro) AS av,
         sum(duration) AS sd, avg(duration) AS ad
  FROM archive WHERE ingest_timestamp BETWEEN TIMESTAMPTZ '2026-03-24 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59.999+00' GROUP BY 1
)
SELECT g.bucket_start, coalesce(a.calls, 0) AS calls, coalesce(a.sv, 0) AS sum_val_euro,
       a.av AS avg_val_euro, CAST(coalesce(a.sd, 0) AS BIGINT) AS sum_duration,
       CAST(a.ad AS DOUBLE) AS avg_duration
FROM grid g LEFT JOIN agg a USING (bucket_start)
