-- Rows of the alert table after a load: stored ids plus ids of accepted messages.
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
)
SELECT count(*) AS count FROM (
  SELECT xdrid FROM alert_store UNION SELECT xdrid FROM checked WHERE reason IS NULL)
