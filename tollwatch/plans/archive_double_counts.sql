-- Record ids that the archive holds on several days; of equal times the greatest value counts.
WITH archive AS (
    SELECT xdrid, CAST(ingest_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, val_euro,
        row_number() OVER (PARTITION BY xdrid, CAST(ingest_timestamp AT TIME ZONE 'UTC' AS DATE)
                           ORDER BY ingest_timestamp DESC, kafka_timestamp DESC, val_euro DESC NULLS LAST) AS nth
    FROM call_records WHERE xdrid IS NOT NULL AND ingest_timestamp IS NOT NULL)
SELECT xdrid, count(*) AS days, min(day) AS first_day, max(day) AS last_day,
    coalesce(sum(val_euro), 0) AS counted_val_euro, arg_max_null(val_euro, day) AS current_val_euro
FROM archive WHERE nth = 1 GROUP BY xdrid HAVING count(*) > 1
