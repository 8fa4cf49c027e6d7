-- Per archive day: calls, distinct callers, total value, late calls.
WITH archive AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT c.*, CAST(ingest_timestamp AS DATE) AS day,
           row_number() OVER (PARTITION BY CAST(ingest_timestamp AS DATE), xdrid
                              ORDER BY ingest_timestamp DESC, kafka_timestamp DESC,
                                       -- equal times: the greatest carried columns, NULL lowest
                                       val_euro DESC NULLS LAST,
                                       raw_caller_number DESC NULLS LAST,
                                       event_timestamp DESC NULLS LAST) AS rn
    FROM call_records c
    WHERE xdrid IS NOT NULL AND ingest_timestamp IS NOT NULL) WHERE rn = 1
)
SELECT 'calls-' || strftime(day, '%Y.%m.%d') AS day_name, count(*) AS calls,
       count(DISTINCT raw_caller_number) AS callers, coalesce(sum(val_euro), 0) AS sum_val_euro,
       count(*) FILTER (WHERE epoch_us(ingest_timestamp) - epoch_us(event_timestamp) > 3600000000) AS late_calls
FROM archive GROUP BY day
