-- Repeated or null keys of the extract and feeds.
WITH cust AS (SELECT DISTINCT customer_id FROM customer_extract WHERE customer_id IS NOT NULL)
, e AS (SELECT 'customer_extract' AS table_name, customer_id AS key_value, count(*) AS copies, count(DISTINCT customer_extract) AS versions FROM customer_extract GROUP BY 2
  UNION ALL SELECT 'product_events', event_id, count(*), count(DISTINCT product_events) FROM product_events GROUP BY 2
  UNION ALL SELECT 'invoices', invoice_id, count(*), count(DISTINCT invoices) FROM invoices GROUP BY 2
  UNION ALL SELECT 'tickets', ticket_id, count(*), count(DISTINCT tickets) FROM tickets GROUP BY 2)
SELECT table_name, key_value, copies, versions FROM e WHERE copies > 1 OR key_value IS NULL
