-- Alerts and distinct callers each threshold 1..30 would raise, for 2- and 10-minute windows.
WITH groups AS (
  SELECT m AS window_minutes, raw_caller_number,
         count(DISTINCT raw_called_number) AS d
  FROM call_records, (VALUES (2), (10)) AS sizes(m)
  WHERE event_timestamp IS NOT NULL
  GROUP BY m, raw_caller_number, epoch_us(event_timestamp) // (m * 60000000)
), grid AS (
  SELECT m AS window_minutes, t AS threshold
  FROM (VALUES (2), (10)) AS sizes(m), range(1, 31) AS ts(t)
)
SELECT CAST(g.window_minutes AS INTEGER) AS window_minutes, CAST(g.threshold AS INTEGER) AS threshold,
       count(x.d) AS alerts,
       count(DISTINCT coalesce(x.raw_caller_number, '<null>')) FILTER (WHERE x.d IS NOT NULL) AS callers
FROM grid g LEFT JOIN groups x ON x.window_minutes = g.window_minutes AND x.d > g.threshold
GROUP BY g.window_minutes, g.threshold
