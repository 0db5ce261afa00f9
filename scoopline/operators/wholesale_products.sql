-- needs: _distinct_lines, product_catalog
WITH agg AS (
  SELECT l.product_id, any_value(c.flavor) AS flavor, any_value(c.category) AS category,
         sum(l.quantity) AS units, sum(coalesce(l.unit_price * l.quantity, 0)) AS revenue,
         sum(coalesce(CAST(c.unit_cost AS DECIMAL(10,2)) * l.quantity, 0)) AS cost,
         count(DISTINCT l.ticket_id) AS tickets, avg(l.quantity) AS avg_q
  FROM _distinct_lines l JOIN product_catalog c ON c.product_id = l.product_id
  WHERE l.channel = 'Mayoreo' AND c.flavor IS NOT NULL AND c.category IS NOT NULL
  GROUP BY l.product_id)
SELECT product_id, flavor, category, CAST(units AS BIGINT) AS units,
       round_even(CAST(revenue AS DOUBLE) * 100, 0) / 100 AS revenue,
       round_even(CAST(revenue - cost AS DOUBLE) * 100, 0) / 100 AS gross_margin,
       CAST(tickets AS BIGINT) AS tickets, round_even(avg_q * 100, 0) / 100 AS avg_quantity,
       CAST(row_number() OVER (ORDER BY units DESC NULLS LAST, product_id ASC) AS INTEGER) AS rank
FROM agg
