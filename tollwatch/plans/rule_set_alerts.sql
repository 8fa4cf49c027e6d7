-- Every current enabled rule of the stored rule table over the calls, as one alert stream.
SELECT max(xdrid) AS xdrid, max(tenant) AS tenant, sum(val_euro) AS val_euro, CAST(sum(duration) AS INTEGER) AS duration, raw_caller_number, 'multiple' AS raw_called_number, max(kafka_timestamp) AS "timestamp", max(event_timestamp) AS event_time, max(carrier_in) AS carrier_in, max(carrier_out) AS carrier_out, max(selling_dest) AS selling_dest, 'abroad_sms_storm' AS rule_name
FROM (SELECT c.*, (epoch_us(event_timestamp) // 300000000 - k) * 300000000 AS ws FROM call_records c, range(0, 3) AS h(k) WHERE event_timestamp IS NOT NULL AND (service_type__desc = 'SMS' AND other_party_country <> 'IT')) AS placed
WHERE ws + 900000000 > epoch_us(event_timestamp)
GROUP BY raw_caller_number, ws
HAVING count(DISTINCT raw_called_number) > 25
UNION ALL
SELECT xdrid, tenant, val_euro, duration, raw_caller_number, raw_called_number, kafka_timestamp AS "timestamp", event_timestamp AS event_time, carrier_in, carrier_out, selling_dest, 'costly_call' AS rule_name
FROM call_records WHERE event_timestamp IS NOT NULL AND (val_euro >= 9.5)
UNION ALL
SELECT max(xdrid) AS xdrid, max(tenant) AS tenant, sum(val_euro) AS val_euro, CAST(sum(duration) AS INTEGER) AS duration, raw_caller_number, 'multiple' AS raw_called_number, max(kafka_timestamp) AS "timestamp", max(event_timestamp) AS event_time, max(carrier_in) AS carrier_in, max(carrier_out) AS carrier_out, max(selling_dest) AS selling_dest, 'high_frequency_hop' AS rule_name
FROM (SELECT c.*, (epoch_us(event_timestamp) // 300000000 - k) * 300000000 AS ws FROM call_records c, range(0, 2) AS h(k) WHERE event_timestamp IS NOT NULL) AS placed
WHERE ws + 600000000 > epoch_us(event_timestamp)
GROUP BY raw_caller_number, ws
HAVING count(DISTINCT raw_called_number) > 10
UNION ALL
SELECT xdrid, tenant, val_euro, duration, raw_caller_number, raw_called_number, kafka_timestamp AS "timestamp", event_timestamp AS event_time, carrier_in, carrier_out, selling_dest, 'night_long_calls' AS rule_name
FROM call_records WHERE event_timestamp IS NOT NULL AND (duration >= 3300 AND hour(event_timestamp) < 6)
UNION ALL
SELECT max(xdrid) AS xdrid, max(tenant) AS tenant, sum(val_euro) AS val_euro, CAST(sum(duration) AS INTEGER) AS duration, raw_caller_number, 'multiple' AS raw_called_number, max(kafka_timestamp) AS "timestamp", max(event_timestamp) AS event_time, max(carrier_in) AS carrier_in, max(carrier_out) AS carrier_out, max(selling_dest) AS selling_dest, 'premium_dest_burst' AS rule_name
FROM (SELECT c.*, (epoch_us(event_timestamp) // 300000000 - k) * 300000000 AS ws FROM call_records c, range(0, 1) AS h(k) WHERE event_timestamp IS NOT NULL AND (selling_dest LIKE '%\_PREM' ESCAPE '\')) AS placed
WHERE ws + 300000000 > epoch_us(event_timestamp)
GROUP BY raw_caller_number, ws
HAVING count(DISTINCT raw_called_number) > 5
UNION ALL
SELECT xdrid, tenant, val_euro, duration, raw_caller_number, raw_called_number, kafka_timestamp AS "timestamp", event_timestamp AS event_time, carrier_in, carrier_out, selling_dest, 'simple_copy_rule' AS rule_name
FROM call_records WHERE event_timestamp IS NOT NULL
UNION ALL
SELECT max(xdrid) AS xdrid, max(tenant) AS tenant, sum(val_euro) AS val_euro, CAST(sum(duration) AS INTEGER) AS duration, raw_caller_number, 'multiple' AS raw_called_number, max(kafka_timestamp) AS "timestamp", max(event_timestamp) AS event_time, max(carrier_in) AS carrier_in, max(carrier_out) AS carrier_out, max(selling_dest) AS selling_dest, 'top_callers_2m' AS rule_name
FROM (SELECT c.*, (epoch_us(event_timestamp) // 120000000 - k) * 120000000 AS ws FROM call_records c, range(0, 1) AS h(k) WHERE event_timestamp IS NOT NULL) AS placed
WHERE ws + 120000000 > epoch_us(event_timestamp)
GROUP BY raw_caller_number, ws
HAVING count(DISTINCT raw_called_number) > 3
UNION ALL
SELECT max(xdrid) AS xdrid, max(tenant) AS tenant, sum(val_euro) AS val_euro, CAST(sum(duration) AS INTEGER) AS duration, raw_caller_number, 'multiple' AS raw_called_number, max(kafka_timestamp) AS "timestamp", max(event_timestamp) AS event_time, max(carrier_in) AS carrier_in, max(carrier_out) AS carrier_out, max(selling_dest) AS selling_dest, 'wide_burst_20_in_2m' AS rule_name
FROM (SELECT c.*, (epoch_us(event_timestamp) // 120000000 - k) * 120000000 AS ws FROM call_records c, range(0, 1) AS h(k) WHERE event_timestamp IS NOT NULL) AS placed
WHERE ws + 120000000 > epoch_us(event_timestamp)
GROUP BY raw_caller_number, ws
HAVING count(DISTINCT raw_called_number) > 20
