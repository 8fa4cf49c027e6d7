-- Alert table after merging accepted messages by (xdrid) in alert_offset order.
WITH checked AS (
  SELECT *, CASE
      WHEN xdrid IS NULL THEN 'null_xdrid'
      WHEN rule_name IS NULL THEN 'null_rule_name'
      WHEN length(xdrid) > 36 OR length(raw_caller_number) > 20 OR length(raw_called_number) > 20
        OR length(rule_name) > 100 OR length(tenant) > 50 OR length(carrier_in) > 50
        OR length(carrier_out) > 50 OR length(selling_dest) > 50 THEN 'too_long'
      WHEN abs(round(CAST(CAST(val_euro AS VARCHAR) AS DECIMAL(38, 10)), 2)) >= 100000000 THEN 'value_out_of_range'
    END AS reason
  FROM alert_messages
),
merged AS (
  SELECT xdrid, tenant, val_euro, duration, raw_caller_number, raw_called_number, "timestamp",
         event_time, processing_time, carrier_in, carrier_out, selling_dest, rule_name,
         0 AS src, 0 AS ord
  FROM alert_store
  UNION ALL
  SELECT xdrid, tenant,
         CAST(round(CAST(CAST(val_euro AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(10, 2)),
         duration, raw_caller_number, raw_called_number,
         TRY_CAST("timestamp" AS TIMESTAMPTZ), TRY_CAST(event_time AS TIMESTAMPTZ),
         received_at, carrier_in, carrier_out, selling_dest, rule_name, 1, alert_offset
  FROM checked WHERE reason IS NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY xdrid ORDER BY src DESC, ord DESC) AS rn,
         first_value(processing_time) OVER (PARTITION BY xdrid ORDER BY src, ord) AS first_pt
  FROM merged
)
SELECT xdrid, tenant, val_euro, duration, raw_caller_number, raw_called_number, "timestamp",
       event_time, first_pt AS processing_time, carrier_in, carrier_out, selling_dest, rule_name
FROM ranked WHERE rn = 1
