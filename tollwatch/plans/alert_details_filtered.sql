-- Newest 100 alerts on outbound carrier CR00_ALTAIR and destination SD_IT_STD.
SELECT * FROM alert_store
WHERE event_time BETWEEN TIMESTAMPTZ '2026-03-25 00:00:00+00' AND TIMESTAMPTZ '2026-03-29 23:59:59.999+00' AND carrier_out = 'CR00_ALTAIR' AND selling_dest = 'SD_IT_STD'
ORDER BY event_time DESC, xdrid ASC LIMIT 100
