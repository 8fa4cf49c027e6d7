-- The 20 callers with most call rows.
SELECT raw_caller_number, count(*) AS calls FROM call_records
WHERE raw_caller_number IS NOT NULL
GROUP BY raw_caller_number ORDER BY calls DESC, raw_caller_number LIMIT 20
