-- needs: _distinct_tickets, _distinct_lines, product_catalog, monthly_sales, weekly_sales, hourly_traffic, segment_performance, payment_mix, product_performance
WITH sold AS (
  SELECT t.*, coalesce(total, 0) AS amount, t.ticket_id IN (SELECT ticket_id FROM _distinct_lines) AS has_lines,
         coalesce(customer_id IN (SELECT customer_id FROM customers WHERE segment IS NOT NULL), false) AS has_segment
  FROM _distinct_tickets t
), sold_lines AS (
  SELECT coalesce(unit_price * quantity, 0) AS amount, ticket_id IN (SELECT ticket_id FROM tickets) AS has_ticket,
         product_id IN (SELECT product_id FROM product_catalog WHERE flavor IS NOT NULL AND category IS NOT NULL) AS known
  FROM _distinct_lines
), marts AS (
  SELECT 'monthly_sales' AS mart, sum(total_sales::DECIMAL(38,2)) AS amount FROM monthly_sales
  UNION ALL SELECT 'weekly_sales', sum(total_sales::DECIMAL(38,2)) FROM weekly_sales
  UNION ALL SELECT 'hourly_traffic', sum(total_revenue::DECIMAL(38,2)) FROM hourly_traffic
  UNION ALL SELECT 'segment_performance', sum(total_revenue::DECIMAL(38,2)) FROM segment_performance
  UNION ALL SELECT 'payment_mix', sum(amount::DECIMAL(38,2)) FROM payment_mix
  UNION ALL SELECT 'product_performance', sum(revenue::DECIMAL(38,2)) FROM product_performance
), no_date AS (SELECT -sum(amount) AS amount FROM sold WHERE ts IS NULL
), items AS (
  SELECT mart, 'mart' AS item, amount FROM marts
  UNION ALL SELECT mart, 'tickets', (SELECT sum(amount) FROM sold) FROM marts
  UNION ALL SELECT mart, 'no_date', (SELECT amount FROM no_date) FROM marts
            WHERE mart IN ('monthly_sales', 'weekly_sales', 'hourly_traffic')
  UNION ALL SELECT 'segment_performance', 'no_segment', (SELECT -sum(amount) FROM sold WHERE NOT has_segment)
  UNION ALL SELECT 'payment_mix', 'no_method', (SELECT -sum(amount) FROM sold WHERE payment_method IS NULL)
  UNION ALL SELECT 'product_performance', 'no_lines', (SELECT -sum(amount) FROM sold WHERE NOT has_lines)
  UNION ALL SELECT 'product_performance', 'line_difference',
    coalesce((SELECT sum(amount) FROM sold_lines WHERE has_ticket), 0) - coalesce((SELECT sum(amount) FROM sold WHERE has_lines), 0)
  UNION ALL SELECT 'product_performance', 'missing_ticket', (SELECT sum(amount) FROM sold_lines WHERE NOT has_ticket)
  UNION ALL SELECT 'product_performance', 'unknown_product', (SELECT -sum(amount) FROM sold_lines WHERE NOT known)
)
SELECT mart, item, round_even(coalesce(amount, 0)::DOUBLE, 2) AS amount FROM items
UNION ALL
SELECT mart, 'unexplained', round_even(sum(CASE item WHEN 'mart' THEN 1 ELSE -1 END * coalesce(amount, 0))::DOUBLE, 2)
FROM items GROUP BY mart
