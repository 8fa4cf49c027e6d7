-- The five selling_dest values with most alerts in the dashboard range.
SELECT selling_dest, count(*) AS count FROM alert_store
WHERE event_time BETWEEN TIMESTAMPTZ '2026-03-25 00:00:00+00' AND TIMESTAMPTZ '2026-03-29 23:59:59.999+00'
GROUP BY selling_dest ORDER BY count DESC, selling_dest ASC NULLS LAST LIMIT 5
