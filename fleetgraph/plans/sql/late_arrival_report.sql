WITH e AS (
  SELECT event_id,
         arg_min(source, enqueued_at) AS source,
         min(enqueued_at) AS enqueued_at,
         arg_min(event_time, enqueued_at) AS event_time,
         count(*) AS copies
  FROM fleet_events GROUP BY event_id
),
d AS (SELECT *, (epoch_us(enqueued_at) - epoch_us(event_time)) / 1e6 AS delay FROM e)
SELECT source, CAST(enqueued_at AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE delay > 600) AS late_events,
       count(*) FILTER (WHERE delay < 0) AS early_events,
       CAST(floor(max(delay)) AS BIGINT) AS max_delay_seconds,
       CAST(sum(copies - 1) AS BIGINT) AS redeliveries
FROM d GROUP BY ALL
