-- Per 30-minute bucket, the ten carrier_out values with most archived calls.
WITH archive AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT c.*, CAST(ingest_timestamp AS DATE) AS day,
           row_number() OVER (PARTITION BY CAST(ingest_timestamp AS DATE), xdrid
                              ORDER BY ingest_timestamp DESC, kafka_timestamp DESC,
                                       -- equal times: the greatest carried columns, NULL lowest
                                       val_euro DESC NULLS LAST,
                                       carrier_out DESC NULLS LAST) AS rn
    FROM call_records c
    WHERE xdrid IS NOT NULL AND ingest_timestamp IS NOT NULL) WHERE rn = 1
),
counts AS (
  SELECT make_timestamp(epoch_us(ingest_timestamp) // 1800000000 * 1800000000) AS bucket_start, carrier_out, count(*) AS calls,
         coalesce(sum(val_euro), 0) AS sum_val_euro
  FROM archive WHERE ingest_timestamp BETWEEN TIMESTAMPTZ '2026-03-24 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59.999+00' AND carrier_out IS NOT NULL GROUP BY 1, 2
)
SELECT bucket_start, carrier_out, calls, sum_val_euro FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket_start ORDER BY calls DESC, carrier_out ASC) AS rn
  FROM counts) WHERE rn <= 10
