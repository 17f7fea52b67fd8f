-- Per month, users active again after at least one whole month without activity.
WITH cust AS (SELECT DISTINCT customer_id FROM customer_extract WHERE customer_id IS NOT NULL),
ev_ordered AS (SELECT *, row_number() OVER () AS pos FROM product_events),
ev_accepted AS (
  SELECT * FROM ev_ordered
  WHERE user_id IN (SELECT customer_id FROM cust)
    AND (properties_json IS NULL OR json_valid(properties_json))
),
raw_events AS (
  SELECT event_id, user_id, event_time, event_name, properties_json FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY pos) AS rn FROM ev_accepted) WHERE rn = 1
),
stg_events AS (
  SELECT *, CAST(event_time AS DATE) AS event_date, json_extract_string(properties_json, '$.feature') AS feature
  FROM raw_events
),
months AS (SELECT DISTINCT user_id, CAST(date_trunc('month', event_date) AS DATE) AS month_start FROM stg_events)
SELECT m.month_start, count(*) FILTER (
  WHERE EXISTS (SELECT 1 FROM months e WHERE e.user_id = m.user_id AND e.month_start < m.month_start)
    AND NOT EXISTS (SELECT 1 FROM months e WHERE e.user_id = m.user_id AND e.month_start = m.month_start - INTERVAL 1 MONTH)
) AS reactivated_users
FROM months m GROUP BY 1
