-- Typed customer extract.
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
)
SELECT * FROM typed
