-- Repeatable keys of distinct events.
WITH cust AS (SELECT DISTINCT customer_id FROM customer_extract WHERE customer_id IS NOT NULL)
, d AS (SELECT DISTINCT event_id, user_id, event_time, event_name, properties_json FROM product_events)
SELECT event_id, 'evt_' || user_id || '_' || strftime(event_time, '%Y%m%d%H%M') || '_' || event_name || '_' ||
       CAST(row_number() OVER (PARTITION BY user_id, CAST(event_time AS DATE) ORDER BY event_time, event_id) - 1 AS VARCHAR) AS record_key
FROM d
