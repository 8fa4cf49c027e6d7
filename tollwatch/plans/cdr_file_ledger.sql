-- Per call file name: times read (first lines), lines, and non-header lines.
SELECT file_name, count(*) FILTER (WHERE line_no = 1) AS times_read, count(*) AS lines,
       count(*) FILTER (WHERE split_part(regexp_replace(line, '\r$', ''), ',', 1) <> 'tenant') AS calls
FROM cdr_lines GROUP BY file_name
