-- Number of stored alerts.
SELECT count(*) AS count FROM alert_store
