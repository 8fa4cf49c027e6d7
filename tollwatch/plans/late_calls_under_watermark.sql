-- Calls arriving (5-second broker-time batches) after their 10-minute window closed.
WITH rows AS (
  SELECT *, epoch_us(kafka_timestamp) // 5000000 AS b
  FROM call_records WHERE event_timestamp IS NOT NULL AND kafka_timestamp IS NOT NULL
), batches AS (
  SELECT b, max(event_timestamp) AS m FROM rows GROUP BY b
), marks AS (
  SELECT b, max(m) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 5 SECOND AS watermark
  FROM batches
)
SELECT xdrid, raw_caller_number, raw_called_number, event_timestamp, kafka_timestamp,
       make_timestamp((epoch_us(event_timestamp) // 600000000 + 1) * 600000000) AS window_end,
       watermark
FROM rows JOIN marks USING (b)
WHERE (epoch_us(event_timestamp) // 600000000 + 1) * 600000000 <= epoch_us(watermark)
