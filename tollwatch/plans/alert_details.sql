-- Newest 100 alerts in the dashboard range.
SELECT * FROM alert_store WHERE event_time BETWEEN TIMESTAMPTZ '2026-03-25 00:00:00+00' AND TIMESTAMPTZ '2026-03-29 23:59:59.999+00'
ORDER BY event_time DESC, xdrid ASC LIMIT 100
