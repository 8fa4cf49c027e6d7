-- Old three-column call files: caller, called and call time (no offset means Europe/Rome).
WITH cells AS (
  SELECT line_id, string_split(regexp_replace(line, '\r$', ''), ',') AS c FROM legacy_lines
), typed AS (
  SELECT line_id, nullif(c[1], '') AS caller, nullif(c[2], '') AS called,
         CASE WHEN regexp_full_match(trim(nullif(c[3], '')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN date_trunc('millisecond', CASE WHEN regexp_matches(trim(nullif(c[3], '')), '(Z|[+-]\d{2}(:?\d{2})?)$') THEN TRY_CAST(trim(nullif(c[3], '')) AS TIMESTAMPTZ) ELSE timezone('Europe/Rome', TRY_CAST(trim(nullif(c[3], '')) AS TIMESTAMP)) END) END AS call_time
  FROM cells
)
SELECT line_id, caller, called, call_time,
       CASE WHEN call_time IS NOT NULL
            THEN 'calls-' || strftime(timezone('UTC', call_time), '%Y.%m.%d') END AS day_name
FROM typed WHERE caller IS DISTINCT FROM 'caller'
