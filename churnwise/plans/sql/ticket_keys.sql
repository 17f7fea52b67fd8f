-- Repeatable keys of distinct tickets.
WITH cust AS (SELECT DISTINCT customer_id FROM customer_extract WHERE customer_id IS NOT NULL)
, d AS (SELECT DISTINCT ticket_id, user_id, created_at, category, resolved_at, csat FROM tickets)
SELECT ticket_id, 'tkt_' || user_id || '_' || strftime(created_at, '%Y%m%d%H%M') AS record_key FROM d
