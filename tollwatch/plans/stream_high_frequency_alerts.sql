-- High-frequency alerts for 10-minute windows closed by the 5-second watermark.
SELECT max(xdrid) AS xdrid, max(tenant) AS tenant, sum(val_euro) AS val_euro, CAST(sum(duration) AS INTEGER) AS duration, raw_caller_number, 'multiple' AS raw_called_number, max(kafka_timestamp) AS "timestamp", max(event_timestamp) AS event_time, max(carrier_in) AS carrier_in, max(carrier_out) AS carrier_out, max(selling_dest) AS selling_dest, 'high_frequency_caller' AS rule_name
FROM (SELECT c.*, (epoch_us(event_timestamp) // 600000000 - k) * 600000000 AS ws FROM call_records c, range(0, 1) AS h(k) WHERE event_timestamp IS NOT NULL) AS placed
WHERE ws + 600000000 > epoch_us(event_timestamp)
GROUP BY raw_caller_number, ws
HAVING count(DISTINCT raw_called_number) > 10 AND ws + 600000000 <= epoch_us((SELECT max(event_timestamp) FROM call_records)) - 5000000
