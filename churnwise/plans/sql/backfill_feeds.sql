-- Accepted keys and rejected rows of the whole feeds.
WITH cust AS (SELECT DISTINCT customer_id FROM customer_extract WHERE customer_id IS NOT NULL)
, ev_all AS (SELECT *, row_number() OVER () AS pos FROM product_events),
ev_rules AS (
  SELECT *, CASE WHEN user_id NOT IN (SELECT customer_id FROM cust) THEN 'unknown_user'
                 WHEN properties_json IS NOT NULL AND NOT json_valid(properties_json) THEN 'bad_json' END AS rule
  FROM ev_all WHERE TRUE),
inv_all AS (SELECT *, row_number() OVER () AS pos FROM invoices),
inv_rules AS (
  SELECT *, CASE WHEN subscription_id NOT IN (SELECT 'sub_' || customer_id FROM cust) THEN 'unknown_subscription'
                 WHEN amount_usd IS NULL THEN 'missing_amount' END AS rule
  FROM inv_all WHERE TRUE),
tkt_all AS (SELECT *, row_number() OVER () AS pos FROM tickets),
tkt_rules AS (
  SELECT *, CASE WHEN user_id NOT IN (SELECT customer_id FROM cust) THEN 'unknown_user' END AS rule
  FROM tkt_all WHERE TRUE)
SELECT 'raw_events' AS table_name, count(DISTINCT event_id) FILTER (WHERE rule IS NULL) AS inserted,
       count(*) FILTER (WHERE rule IS NOT NULL) AS rejected FROM ev_rules
UNION ALL SELECT 'raw_invoices', count(DISTINCT invoice_id) FILTER (WHERE rule IS NULL), count(*) FILTER (WHERE rule IS NOT NULL) FROM inv_rules
UNION ALL SELECT 'raw_tickets', count(DISTINCT ticket_id) FILTER (WHERE rule IS NULL), count(*) FILTER (WHERE rule IS NOT NULL) FROM tkt_rules
