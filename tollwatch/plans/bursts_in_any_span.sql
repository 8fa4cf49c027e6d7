-- More than 10 distinct numbers within the 10 minutes up to any call, by comparing each call with those before it.
WITH calls AS (
    SELECT DISTINCT raw_caller_number AS caller, raw_called_number AS called, epoch_us(event_timestamp) AS t
    FROM call_records WHERE event_timestamp IS NOT NULL AND raw_called_number IS NOT NULL),
ends AS (SELECT DISTINCT caller, t FROM calls),
counted AS (
    SELECT e.caller, e.t, count(DISTINCT c.called) AS numbers
    FROM ends AS e JOIN calls AS c ON c.caller IS NOT DISTINCT FROM e.caller AND c.t <= e.t AND c.t > e.t - 600000000
    GROUP BY e.caller, e.t HAVING count(DISTINCT c.called) > 10)
SELECT caller AS raw_caller_number, make_timestamptz(t // 600000000 * 600000000) AS slot_start,
    make_timestamptz(min(t)) AS first_over_limit, make_timestamptz(first(t ORDER BY numbers DESC, t)) AS peak_at,
    max(numbers) AS peak_distinct
FROM counted GROUP BY caller, t // 600000000
