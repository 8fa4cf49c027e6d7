-- Callers by windows flagged, from the current window-alert rows.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY caller, window_start ORDER BY seq DESC) AS rn
    FROM window_alerts) WHERE rn = 1
)
SELECT caller, count(*) AS windows_flagged, max(distinct_called_count) AS max_distinct,
       sum(val_euro) AS total_val_euro, min(window_start) AS first_window,
       max(window_start) AS last_window
FROM cur GROUP BY caller
