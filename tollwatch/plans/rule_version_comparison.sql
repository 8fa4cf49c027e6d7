-- Alerts per caller under the last two versions of each rule of the stored rule table that has several.
WITH windows AS (
    SELECT raw_caller_number, epoch_us(event_timestamp) // 600000000 AS ws FROM call_records
    WHERE event_timestamp IS NOT NULL GROUP BY ALL HAVING count(DISTINCT raw_called_number) > 10)
SELECT 'high_frequency_caller' AS rule_name, raw_caller_number, 1 AS old_version, 2 AS new_version,
    count(*) AS old_alerts, count(*) AS new_alerts FROM windows GROUP BY raw_caller_number
UNION ALL
SELECT 'night_long_calls' AS rule_name, raw_caller_number, 1 AS old_version, 2 AS new_version,
    count(*) FILTER (duration > 3000 AND hour(event_timestamp) < 5) AS old_alerts,
    count(*) FILTER (duration >= 3300 AND hour(event_timestamp) < 6) AS new_alerts
FROM call_records WHERE event_timestamp IS NOT NULL GROUP BY raw_caller_number HAVING old_alerts + new_alerts > 0
