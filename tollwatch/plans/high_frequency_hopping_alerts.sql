-- 10-minute windows starting every 5 minutes; each call lies in two of them.
WITH placed AS (
  SELECT c.*, (epoch_us(event_timestamp) // 300000000 - k) * 300000000 AS ws
  FROM call_records c, (VALUES (0), (1)) AS hops(k)
  WHERE event_timestamp IS NOT NULL
)
SELECT max(xdrid) AS xdrid, max(tenant) AS tenant, sum(val_euro) AS val_euro,
       CAST(sum(duration) AS INTEGER) AS duration, raw_caller_number,
       'multiple' AS raw_called_number, max(kafka_timestamp) AS "timestamp",
       max(event_timestamp) AS event_time, max(carrier_in) AS carrier_in,
       max(carrier_out) AS carrier_out, max(selling_dest) AS selling_dest,
       'high_frequency_hop' AS rule_name,
       make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end
FROM placed
GROUP BY raw_caller_number, ws
HAVING count(DISTINCT raw_called_number) > 10
