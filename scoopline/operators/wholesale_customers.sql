-- needs: _distinct_tickets
WITH wt AS (
  SELECT t.* FROM _distinct_tickets t
  WHERE t.ticket_id IN (SELECT ticket_id FROM ticket_lines WHERE channel = 'Mayoreo')),
agg AS (
  SELECT wt.customer_id, any_value(c.name) AS name, any_value(c.segment) AS segment,
         any_value(c.business_type) AS business_type, any_value(c.purchase_frequency) AS purchase_frequency,
         sum(wt.total) AS spent, count(*) AS orders, count(wt.total) AS n
  FROM wt JOIN customers c ON c.customer_id = wt.customer_id
  WHERE c.name IS NOT NULL AND c.segment IS NOT NULL AND c.business_type IS NOT NULL AND c.purchase_frequency IS NOT NULL
  GROUP BY wt.customer_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY spent DESC NULLS LAST, customer_id ASC) AS rk FROM agg)
SELECT customer_id, name, segment, business_type, purchase_frequency,
       round_even(CAST(spent AS DOUBLE) * 100, 0) / 100 AS total_spent, CAST(orders AS BIGINT) AS orders,
       round_even(CAST(spent AS DOUBLE) / n * 100, 0) / 100 AS avg_ticket, CAST(rk AS INTEGER) AS rank
FROM ranked WHERE rk <= 100
