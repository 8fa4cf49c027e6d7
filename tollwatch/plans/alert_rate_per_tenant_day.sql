-- Alerts per 1,000 calls for each tenant and UTC day of the call time.
WITH a AS (
  SELECT tenant, CAST(event_time AS DATE) AS day, count(*) AS alerts
  FROM alert_store WHERE event_time IS NOT NULL GROUP BY 1, 2
), c AS (
  SELECT tenant, CAST(event_timestamp AS DATE) AS day, count(*) AS calls
  FROM call_records WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(a.tenant, c.tenant) AS tenant, coalesce(a.day, c.day) AS day,
       coalesce(c.calls, 0) AS calls, coalesce(a.alerts, 0) AS alerts,
       CASE WHEN coalesce(c.calls, 0) > 0 THEN coalesce(a.alerts, 0) * 1000.0 / c.calls END
         AS alerts_per_1000_calls
FROM a FULL OUTER JOIN c ON a.tenant IS NOT DISTINCT FROM c.tenant AND a.day = c.day
