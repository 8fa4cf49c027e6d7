-- Calls and exact distinct called numbers per caller and 10-minute window.
SELECT raw_caller_number,
       make_timestamp((epoch_us(event_timestamp) // 600000000) * 600000000) AS window_start,
       count(*) AS calls, count(DISTINCT raw_called_number) AS distinct_called
FROM call_records
WHERE event_timestamp IS NOT NULL
GROUP BY raw_caller_number, epoch_us(event_timestamp) // 600000000
