-- Callers with more than 10 distinct called numbers in an epoch-aligned 10-minute window.
SELECT max(xdrid) AS xdrid, max(tenant) AS tenant, sum(val_euro) AS val_euro,
       CAST(sum(duration) AS INTEGER) AS duration, raw_caller_number,
       'multiple' AS raw_called_number, max(kafka_timestamp) AS "timestamp",
       max(event_timestamp) AS event_time, max(carrier_in) AS carrier_in,
       max(carrier_out) AS carrier_out, max(selling_dest) AS selling_dest,
       'high_frequency_caller' AS rule_name
FROM call_records
WHERE event_timestamp IS NOT NULL
GROUP BY raw_caller_number, epoch_us(event_timestamp) // 600000000
HAVING count(DISTINCT raw_called_number) > 10
