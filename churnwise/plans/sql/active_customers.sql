-- Distinct users with a covering subscription per spine day, as the literal range join.
WITH na AS (
  SELECT CASE WHEN customer_id = '' OR customer_id IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_id END AS customer_id, CASE WHEN industry = '' OR industry IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE industry END AS industry, CASE WHEN region = '' OR region IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE region END AS region, CASE WHEN signup_date = '' OR signup_date IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE signup_date END AS signup_date, CASE WHEN plan_type = '' OR plan_type IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE plan_type END AS plan_type, CASE WHEN monthly_revenue = '' OR monthly_revenue IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE monthly_revenue END AS monthly_revenue, CASE WHEN churned = '' OR churned IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE churned END AS churned, CASE WHEN renewal_date = '' OR renewal_date IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE renewal_date END AS renewal_date, CASE WHEN sales_rep = '' OR sales_rep IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE sales_rep END AS sales_rep, CASE WHEN usage_score = '' OR usage_score IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE usage_score END AS usage_score, CASE WHEN nps_score = '' OR nps_score IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE nps_score END AS nps_score
  FROM customer_extract
),
typed AS (
  SELECT customer_id, industry, region,
         CAST(signup_date AS DATE) AS signup_date,
         plan_type,
         CAST(round(TRY_CAST(trim(monthly_revenue) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS monthly_revenue,
         CAST(trim(churned) AS INTEGER) AS churned,
         CASE WHEN regexp_full_match(renewal_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(renewal_date, '%Y-%m-%d')::DATE END AS renewal_date,
         sales_rep,
         CASE WHEN regexp_full_match(usage_score, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(usage_score) AS INTEGER) END AS usage_score,
         CASE WHEN regexp_full_match(nps_score, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(nps_score) AS INTEGER) END AS nps_score
  FROM na
),
raw_users AS (
  SELECT customer_id AS user_id, signup_date AS created_at, industry, region, sales_rep FROM typed
),
raw_plans AS (
  SELECT lower(regexp_replace(plan_type, '^\s+|\s+$', '', 'g')) || '_m' AS plan_id,
         plan_type AS plan_name,
         CAST(CAST(floor(median(CAST(monthly_revenue * 100 AS BIGINT)) + 0.5) AS BIGINT) / 100.0 AS DECIMAL(10,2)) AS price_usd,
         'monthly' AS billing_period
  FROM typed WHERE plan_type IS NOT NULL GROUP BY plan_type
),
raw_subscriptions AS (
  SELECT 'sub_' || customer_id AS subscription_id, customer_id AS user_id,
         lower(regexp_replace(plan_type, '^\s+|\s+$', '', 'g')) || '_m' AS plan_id,
         signup_date AS start_at,
         CASE WHEN churned = 1 THEN renewal_date END AS end_at,
         CASE WHEN churned = 1 THEN 'canceled' ELSE 'active' END AS status,
         CAST(NULL AS VARCHAR) AS cancel_reason
  FROM typed
),
raw_nps AS (
  SELECT 'nps_' || customer_id AS nps_id, customer_id AS user_id,
         coalesce(renewal_date, signup_date) AS survey_at, nps_score FROM typed
),
raw_user_attributes AS (
  SELECT customer_id AS user_id, usage_score, monthly_revenue AS base_mrr, nps_score,
         TIMESTAMP '2026-01-31 23:00:00' AS updated_at FROM typed
),
stg_subscriptions AS (
  SELECT s.subscription_id, s.user_id, s.plan_id, s.start_at AS start_date, s.end_at AS end_date,
         s.status, s.cancel_reason, p.price_usd AS plan_price_usd
  FROM raw_subscriptions s JOIN raw_plans p ON s.plan_id = p.plan_id
),
cust AS (SELECT DISTINCT customer_id FROM customer_extract WHERE customer_id IS NOT NULL),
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
bounds AS (
  SELECT least((SELECT min(signup_date) FROM typed), (SELECT min(event_date) FROM stg_events)) AS lo,
         greatest((SELECT max(signup_date) FROM typed), (SELECT max(event_date) FROM stg_events)) AS hi
),
dim_date AS (
  SELECT CAST(d AS DATE) AS date_day, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         CAST(date_trunc('month', d) AS DATE) AS month_start, CAST(weekofyear(d) AS INTEGER) AS week,
         CAST(isodow(d) AS INTEGER) AS day_of_week
  FROM bounds, LATERAL (SELECT unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS d)
)
SELECT d.date_day, count(DISTINCT s.user_id) AS active_customers
FROM dim_date d JOIN stg_subscriptions s
  ON s.start_date <= d.date_day AND (s.end_date IS NULL OR s.end_date > d.date_day)
GROUP BY d.date_day
