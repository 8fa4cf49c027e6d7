-- One alert per call that has a call time.
SELECT xdrid, tenant, val_euro, duration, raw_caller_number, raw_called_number,
       kafka_timestamp AS "timestamp", event_timestamp AS event_time,
       carrier_in, carrier_out, selling_dest, 'simple_copy_rule' AS rule_name
FROM call_records
WHERE event_timestamp IS NOT NULL
