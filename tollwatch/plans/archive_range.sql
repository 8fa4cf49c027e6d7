-- Archive rows of 2026-03-26 and 2026-03-27.
WITH archive AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT c.*, CAST(ingest_timestamp AS DATE) AS day,
           row_number() OVER (PARTITION BY CAST(ingest_timestamp AS DATE), xdrid
                              ORDER BY ingest_timestamp DESC, kafka_timestamp DESC,
                                       -- equal times: the greatest other columns, NULL lowest
                                       tenant DESC NULLS LAST,
                                       val_euro DESC NULLS LAST,
                                       duration DESC NULLS LAST,
                                       economicUnitValue DESC NULLS LAST,
                                       other_party_country DESC NULLS LAST,
                                       routing_dest DESC NULLS LAST,
                                       service_type__desc DESC NULLS LAST,
                                       op35 DESC NULLS LAST,
                                       carrier_in DESC NULLS LAST,
                                       carrier_out DESC NULLS LAST,
                                       selling_dest DESC NULLS LAST,
                                       raw_caller_number DESC NULLS LAST,
                                       raw_called_number DESC NULLS LAST,
                                       paese_destinazione DESC NULLS LAST,
                                       event_timestamp DESC NULLS LAST,
                                       event_type DESC NULLS LAST) AS rn
    FROM call_records c
    WHERE xdrid IS NOT NULL AND ingest_timestamp IS NOT NULL) WHERE rn = 1
)
SELECT xdrid, tenant, val_euro, duration, economicUnitValue, other_party_country, routing_dest, service_type__desc, op35, carrier_in, carrier_out, selling_dest, raw_caller_number, raw_called_number, paese_destinazione, event_timestamp, event_type, kafka_timestamp, ingest_timestamp, day, 'calls-' || strftime(day, '%Y.%m.%d') AS day_name FROM archive
WHERE day BETWEEN DATE '2026-03-26' AND DATE '2026-03-27'
