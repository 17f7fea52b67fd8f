-- The run log without the generate pipeline.
WITH cust AS (SELECT DISTINCT customer_id FROM customer_extract WHERE customer_id IS NOT NULL)
SELECT pipeline, last_run_at FROM etl_run_log WHERE pipeline IS DISTINCT FROM 'generate'
