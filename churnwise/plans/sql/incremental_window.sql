-- Windows of pipelines generate and first_run as of 2026-01-31.
WITH cust AS (SELECT DISTINCT customer_id FROM customer_extract WHERE customer_id IS NOT NULL)
, p AS (SELECT * FROM (VALUES ('generate'), ('first_run')) t(pipeline)),
m AS (SELECT pipeline, max(last_run_at) AS last_run_at FROM etl_run_log WHERE last_run_at IS NOT NULL GROUP BY 1),
w AS (SELECT p.pipeline,
             CASE WHEN m.last_run_at IS NOT NULL THEN CAST(m.last_run_at AS DATE) + 1 ELSE DATE '2026-01-31' - 7 END AS window_start,
             DATE '2026-01-31' AS window_end
      FROM p LEFT JOIN m ON m.pipeline = p.pipeline)
SELECT pipeline, CAST(window_start AS DATE) AS window_start, window_end,
       CAST(greatest(0, window_end - CAST(window_start AS DATE) + 1) AS INTEGER) AS days FROM w
