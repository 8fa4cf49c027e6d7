-- Country breakdown per 30-minute bucket padded with zero-count countries.
WITH archive AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT c.*, CAST(ingest_timestamp AS DATE) AS day,
           row_number() OVER (PARTITION BY CAST(ingest_timestamp AS DATE), xdrid
                              ORDER BY ingest_timestamp DESC, kafka_timestamp DESC,
                                       -- equal times: the greatest carried columns, NULL lowest
                                       val_euro DESC NULLS LAST,
                                       paese_destinazione DESC NULLS LAST) AS rn
    FROM call_records c
    WHERE xdrid IS NOT NULL AND ingest_timestamp IS NOT NULL) WHERE rn = 1
),
grid AS (
  SELECT make_timestamp(b * 1800000000) AS bucket_start
  FROM range(epoch_us(TIMESTAMPTZ '2026-03-24 00:00:00+00') // 1800000000,
             epoch_us(TIMESTAMPTZ '2026-03-31 23:59:59.999+00') // 1800000000 + 1) AS t(b)
),
terms AS (SELECT DISTINCT paese_destinazione FROM archive WHERE ingest_timestamp BETWEEN TIMESTAMPTZ '2026-03-24 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59.999+00' AND paese_destinazione IS NOT NULL),
counts AS (
  SELECT make_timestamp(epoch_us(ingest_timestamp) // 1800000000 * 1800000000) AS bucket_start, paese_destinazione, count(*) AS calls,
         coalesce(sum(val_euro), 0) AS sum_val_euro
  FROM archive WHERE ingest_timestamp BETWEEN TIMESTAMPTZ '2026-03-24 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59.999+00' AND paese_destinazione IS NOT NULL GROUP BY 1, 2
),
dense AS (
  SELECT g.bucket_start, t.paese_destinazione, coalesce(c.calls, 0) AS calls,
         coalesce(c.sum_val_euro, 0) AS sum_val_euro
  FROM grid g CROSS JOIN terms t LEFT JOIN counts c USING (bucket_start, paese_destinazione)
)
SELECT bucket_start, paese_destinazione, calls, sum_val_euro FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket_start ORDER BY calls DESC, paese_destinazione ASC) AS rn
  FROM dense) WHERE rn <= 10
