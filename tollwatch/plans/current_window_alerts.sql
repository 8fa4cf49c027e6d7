-- Current row per (caller, window_start): the greatest seq.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY caller, window_start ORDER BY seq DESC) AS rn
  FROM window_alerts) WHERE rn = 1
