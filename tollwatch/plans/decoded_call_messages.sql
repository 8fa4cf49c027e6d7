-- Typed calls decoded from call topic records: lenient fields, broker time as kafka_timestamp.
WITH objects AS (
  SELECT "partition", "offset", "timestamp" AS kafka_timestamp, decode(value) AS v
  FROM call_messages
  WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
), typed AS (
  SELECT "partition", "offset",
         json_extract_string(v, '$."xdrid"') AS xdrid,
         json_extract_string(v, '$."tenant"') AS tenant,
         CASE WHEN regexp_full_match(trim(json_extract_string(v, '$."val_euro"')), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(trim(json_extract_string(v, '$."val_euro"')) AS DOUBLE) END AS val_euro,
         CASE WHEN regexp_full_match(trim(json_extract_string(v, '$."duration"')), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(CASE WHEN regexp_extract(trim(json_extract_string(v, '$."duration"')), '^([+-]?\d*)', 1) IN ('', '+', '-') THEN '0' ELSE regexp_extract(trim(json_extract_string(v, '$."duration"')), '^([+-]?\d*)', 1) END AS INTEGER) WHEN regexp_full_match(trim(json_extract_string(v, '$."duration"')), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AND abs(TRY_CAST(trim(json_extract_string(v, '$."duration"')) AS DOUBLE)) < 2147483648 THEN CAST(trunc(TRY_CAST(trim(json_extract_string(v, '$."duration"')) AS DOUBLE)) AS INTEGER) END AS duration,
         CASE WHEN regexp_full_match(trim(json_extract_string(v, '$."economicUnitValue"')), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(trim(json_extract_string(v, '$."economicUnitValue"')) AS DOUBLE) END AS economicUnitValue,
         json_extract_string(v, '$."other_party_country"') AS other_party_country,
         json_extract_string(v, '$."routing_dest"') AS routing_dest,
         json_extract_string(v, '$."service_type__desc"') AS service_type__desc,
         json_extract_string(v, '$."op35"') AS op35,
         json_extract_string(v, '$."carrier_in"') AS carrier_in,
         json_extract_string(v, '$."carrier_out"') AS carrier_out,
         json_extract_string(v, '$."selling_dest"') AS selling_dest,
         json_extract_string(v, '$."raw_caller_number"') AS raw_caller_number,
         json_extract_string(v, '$."raw_called_number"') AS raw_called_number,
         json_extract_string(v, '$."paese_destinazione"') AS paese_destinazione,
         CASE WHEN regexp_full_match(trim(json_extract_string(v, '$."event_timestamp"')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN date_trunc('millisecond', TRY_CAST(trim(json_extract_string(v, '$."event_timestamp"')) AS TIMESTAMPTZ)) END AS event_timestamp,
         json_extract_string(v, '$."event_type"') AS event_type, kafka_timestamp,
         CASE WHEN regexp_full_match(trim(json_extract_string(v, '$."@timestamp"')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN date_trunc('millisecond', TRY_CAST(trim(json_extract_string(v, '$."@timestamp"')) AS TIMESTAMPTZ)) END AS ingest_timestamp
  FROM objects
)
SELECT * FROM typed
WHERE coalesce(CAST(xdrid AS VARCHAR), CAST(tenant AS VARCHAR), CAST(val_euro AS VARCHAR), CAST(duration AS VARCHAR), CAST(economicUnitValue AS VARCHAR), CAST(other_party_country AS VARCHAR), CAST(routing_dest AS VARCHAR), CAST(service_type__desc AS VARCHAR), CAST(op35 AS VARCHAR), CAST(carrier_in AS VARCHAR), CAST(carrier_out AS VARCHAR), CAST(selling_dest AS VARCHAR), CAST(raw_caller_number AS VARCHAR), CAST(raw_called_number AS VARCHAR), CAST(paese_destinazione AS VARCHAR), CAST(event_timestamp AS VARCHAR), CAST(event_type AS VARCHAR), CAST(ingest_timestamp AS VARCHAR)) IS NOT NULL
