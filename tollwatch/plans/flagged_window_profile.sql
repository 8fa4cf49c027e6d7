-- Per minute inside each flagged 10-minute caller window: calls and distinct called numbers.
WITH flagged AS (
  SELECT raw_caller_number, epoch_us(event_timestamp) // 600000000 AS w
  FROM call_records WHERE event_timestamp IS NOT NULL
  GROUP BY 1, 2 HAVING count(DISTINCT raw_called_number) > 10
)
SELECT c.raw_caller_number,
       make_timestamp(epoch_us(c.event_timestamp) // 600000000 * 600000000) AS window_start,
       make_timestamp(epoch_us(c.event_timestamp) // 60000000 * 60000000) AS step_start,
       count(*) AS calls, count(DISTINCT c.raw_called_number) AS distinct_called
FROM call_records c JOIN flagged f
  ON c.raw_caller_number IS NOT DISTINCT FROM f.raw_caller_number
 AND epoch_us(c.event_timestamp) // 600000000 = f.w
WHERE c.event_timestamp IS NOT NULL
GROUP BY 1, 2, 3
