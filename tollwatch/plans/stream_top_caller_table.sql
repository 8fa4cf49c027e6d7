-- Top-callers window rows for 2-minute windows closed by the 5-second watermark.
SELECT 'Caller chiamati > 3 in 2 minuti' AS rule, raw_caller_number AS caller,
       count(DISTINCT raw_called_number) AS distinct_called_count,
       max(tenant) AS tenant, sum(coalesce(val_euro, 0)) AS val_euro,
       CAST(sum(duration) AS BIGINT) AS duration,
       sum(coalesce(economicUnitValue, 0)) AS economicUnitValue,
       max(other_party_country) AS other_party_country, max(routing_dest) AS routing_dest,
       max(service_type__desc) AS service_type__desc, max(carrier_in) AS carrier_in,
       max(carrier_out) AS carrier_out, max(selling_dest) AS selling_dest,
       max(paese_destinazione) AS paese_destinazione, max(xdrid) AS xdrid,
       make_timestamp((epoch_us(event_timestamp) // 120000000) * 120000000) AS window_start,
       make_timestamp((epoch_us(event_timestamp) // 120000000 + 1) * 120000000) AS window_end
FROM call_records
WHERE event_timestamp IS NOT NULL
GROUP BY raw_caller_number, epoch_us(event_timestamp) // 120000000
HAVING count(DISTINCT raw_called_number) > 3
   AND (epoch_us(event_timestamp) // 120000000 + 1) * 120000000 <= epoch_us((SELECT max(event_timestamp) FROM call_records)) - 5000000
