-- Full switch records narrowed to the 16 call columns (times without offset are Europe/Rome).
SELECT record_id,
       CASE WHEN regexp_full_match(json_extract_string(doc, '$."xdr_id"'), '^\d+$') THEN json_extract_string(doc, '$."xdr_id"') ELSE CAST(TRY_CAST(json_extract_string(doc, '$."xdr_id"') AS DECIMAL(38, 0)) AS VARCHAR) END AS xdrid,
       json_extract_string(doc, '$."tenant"') AS tenant,
       CASE WHEN regexp_full_match(trim(json_extract_string(doc, '$."val_euro"')), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(trim(json_extract_string(doc, '$."val_euro"')) AS DOUBLE) END AS val_euro,
       CASE WHEN regexp_full_match(trim(json_extract_string(doc, '$."duration"')), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(CASE WHEN regexp_extract(trim(json_extract_string(doc, '$."duration"')), '^([+-]?\d*)', 1) IN ('', '+', '-') THEN '0' ELSE regexp_extract(trim(json_extract_string(doc, '$."duration"')), '^([+-]?\d*)', 1) END AS INTEGER) WHEN regexp_full_match(trim(json_extract_string(doc, '$."duration"')), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AND abs(TRY_CAST(trim(json_extract_string(doc, '$."duration"')) AS DOUBLE)) < 2147483648 THEN CAST(trunc(TRY_CAST(trim(json_extract_string(doc, '$."duration"')) AS DOUBLE)) AS INTEGER) END AS duration,
       CASE WHEN regexp_full_match(trim(json_extract_string(doc, '$."economicUnitValue"')), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(trim(json_extract_string(doc, '$."economicUnitValue"')) AS DOUBLE) END AS economicUnitValue,
       json_extract_string(doc, '$."other_party_country"') AS other_party_country,
       json_extract_string(doc, '$."routing_dest"') AS routing_dest,
       json_extract_string(doc, '$."service_type__desc"') AS service_type__desc,
       json_extract_string(doc, '$."op35"') AS op35,
       json_extract_string(doc, '$."carrier_in"') AS carrier_in,
       json_extract_string(doc, '$."carrier_out"') AS carrier_out,
       json_extract_string(doc, '$."selling_dest"') AS selling_dest,
       json_extract_string(doc, '$."raw_caller_number"') AS raw_caller_number,
       json_extract_string(doc, '$."raw_called_number"') AS raw_called_number,
       json_extract_string(doc, '$."paese_destinazione"') AS paese_destinazione,
       CASE WHEN regexp_full_match(trim(json_extract_string(doc, '$."timestamp"')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN date_trunc('millisecond', CASE WHEN regexp_matches(trim(json_extract_string(doc, '$."timestamp"')), '(Z|[+-]\d{2}(:?\d{2})?)$') THEN TRY_CAST(trim(json_extract_string(doc, '$."timestamp"')) AS TIMESTAMPTZ) ELSE timezone('Europe/Rome', TRY_CAST(trim(json_extract_string(doc, '$."timestamp"')) AS TIMESTAMP)) END) END AS event_timestamp
FROM wide_records
