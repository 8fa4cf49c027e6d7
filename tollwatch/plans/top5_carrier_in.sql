-- The five carrier_in values with most alerts in the dashboard range.
SELECT carrier_in, count(*) AS count FROM alert_store
WHERE event_time BETWEEN TIMESTAMPTZ '2026-03-25 00:00:00+00' AND TIMESTAMPTZ '2026-03-29 23:59:59.999+00'
GROUP BY carrier_in ORDER BY count DESC, carrier_in ASC NULLS LAST LIMIT 5
