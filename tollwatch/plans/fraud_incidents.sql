-- Overlapping or touching flagged 10-minute windows of one caller, with all of its calls in that span.
WITH placed AS (
    SELECT raw_caller_number AS caller, raw_called_number AS called, (epoch_us(event_timestamp) // 300000000 - k) * 300000000 AS ws
    FROM call_records, range(0, 2) AS h(k) WHERE event_timestamp IS NOT NULL),
flagged AS (SELECT caller, ws FROM placed GROUP BY caller, ws HAVING count(DISTINCT called) > 10),
opened AS (
    SELECT caller, ws, CASE WHEN ws <= lag(ws) OVER (PARTITION BY caller ORDER BY ws) + 600000000 THEN 0 ELSE 1 END AS opens FROM flagged),
numbered AS (SELECT caller, ws, sum(opens) OVER (PARTITION BY caller ORDER BY ws) AS nth FROM opened),
incidents AS (
    SELECT caller, min(ws) AS lo, max(ws) + 600000000 AS hi, count(*) AS windows FROM numbered GROUP BY caller, nth)
SELECT i.caller AS raw_caller_number, make_timestamptz(lo) AS incident_start, make_timestamptz(hi) AS incident_end, windows,
    count(*) AS calls, count(DISTINCT raw_called_number) AS distinct_called, coalesce(sum(val_euro), 0) AS total_val_euro,
    CAST(coalesce(sum(duration), 0) AS BIGINT) AS total_duration, min(event_timestamp) AS first_call, max(event_timestamp) AS last_call
FROM incidents AS i JOIN call_records AS c
    ON c.raw_caller_number IS NOT DISTINCT FROM i.caller AND epoch_us(event_timestamp) >= lo AND epoch_us(event_timestamp) < hi
GROUP BY i.caller, lo, hi, windows
