-- Daily alert volume per rule.
SELECT rule_name, CAST(event_time AS DATE) AS day, count(*) AS alerts,
       count(DISTINCT raw_caller_number) AS callers,
       CAST(sum(val_euro) AS DECIMAL(20, 2)) AS total_val_euro
FROM alert_store
GROUP BY rule_name, CAST(event_time AS DATE)
