-- Premium destinations dialled in bursts: more than 5 distinct numbers in 5 minutes.
SELECT max(xdrid) AS xdrid, max(tenant) AS tenant, sum(val_euro) AS val_euro,
       CAST(sum(duration) AS INTEGER) AS duration, raw_caller_number,
       'multiple' AS raw_called_number, max(kafka_timestamp) AS "timestamp",
       max(event_timestamp) AS event_time, max(carrier_in) AS carrier_in,
       max(carrier_out) AS carrier_out, max(selling_dest) AS selling_dest,
       'premium_dest_burst' AS rule_name
FROM call_records
WHERE event_timestamp IS NOT NULL AND selling_dest LIKE '%\_PREM' ESCAPE '\'
GROUP BY raw_caller_number, epoch_us(event_timestamp) // 300000000
HAVING count(DISTINCT raw_called_number) > 5
