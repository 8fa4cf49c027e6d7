-- One alert per call, both alert times from broker time at millisecond precision.
SELECT xdrid, tenant, val_euro, duration, raw_caller_number, raw_called_number,
       date_trunc('millisecond', kafka_timestamp) AS "timestamp",
       date_trunc('millisecond', kafka_timestamp) AS event_time,
       carrier_in, carrier_out, selling_dest, 'simple_copy_rule' AS rule_name
FROM call_records
