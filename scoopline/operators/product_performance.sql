-- needs: _distinct_lines, product_catalog
WITH agg AS (
  SELECT l.product_id, any_value(c.flavor) AS flavor, any_value(c.category) AS category,
         sum(coalesce(l.unit_price * l.quantity, 0)) AS revenue,
         sum(coalesce(CAST(c.unit_cost AS DECIMAL(10,2)) * l.quantity, 0)) AS cost,
         sum(l.quantity) AS units, count(DISTINCT l.ticket_id) AS tickets,
         avg(CAST(l.unit_price AS DOUBLE)) AS avg_price_raw,
         sum(l.unit_price) AS price_sum, count(l.unit_price) AS price_n
  FROM _distinct_lines l JOIN product_catalog c ON c.product_id = l.product_id
  WHERE c.flavor IS NOT NULL AND c.category IS NOT NULL
  GROUP BY l.product_id)
SELECT product_id, flavor, category,
       CAST(row_number() OVER (ORDER BY revenue DESC, product_id ASC) AS INTEGER) AS sales_rank,
       round_even(CAST(revenue AS DOUBLE) * 100, 0) / 100 AS revenue,
       round_even(CAST(cost AS DOUBLE) * 100, 0) / 100 AS total_cost,
       round_even(CAST(revenue - cost AS DOUBLE) * 100, 0) / 100 AS gross_margin,
       CASE WHEN revenue <> 0 THEN round_even((round_even(CAST(revenue - cost AS DOUBLE) * 100, 0) / 100) / CAST(revenue AS DOUBLE) * 10000, 0) / 10000 END AS margin_ratio,
       CAST(units AS BIGINT) AS units, CAST(tickets AS BIGINT) AS tickets,
       round_even(CAST(price_sum AS DOUBLE) / price_n * 100, 0) / 100 AS avg_price
FROM agg
