-- Tickets per creation day and category, and the share resolved within 24 hours.
WITH accepted AS (
  SELECT *, row_number() OVER () AS pos FROM tickets
), first_copies AS (
  SELECT * FROM accepted WHERE user_id IN (SELECT customer_id FROM customer_extract)
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY pos) = 1
)
SELECT CAST(created_at AS DATE) AS created_date, category, count(*) AS tickets,
       count(*) FILTER (WHERE resolved_at <= created_at + INTERVAL 24 HOUR) AS resolved_24h,
       count(*) FILTER (WHERE resolved_at <= created_at + INTERVAL 24 HOUR) / count(*) AS sla_share
FROM first_copies GROUP BY ALL
