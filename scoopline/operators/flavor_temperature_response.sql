-- needs: _distinct_tickets, _distinct_lines
WITH w AS (SELECT date AS sale_date, CAST(floor(temperature / 5) * 5 AS INTEGER) AS temp_band, precipitation > 0 AS rainy
           FROM weather WHERE temperature IS NOT NULL AND precipitation IS NOT NULL),
t AS (SELECT ticket_id, CAST(ts AS DATE) AS sale_date FROM _distinct_tickets WHERE ts IS NOT NULL),
days AS (SELECT temp_band, rainy, count(*) AS days FROM (SELECT DISTINCT sale_date FROM t) d JOIN w USING (sale_date)
         GROUP BY temp_band, rainy),
sold AS (
  SELECT ['Vainilla','Chocolate','Fresa','Mango','Limón','Pistache','Nuez','Cajeta','Guanábana','Mamey','Tamarindo','Coco','Frambuesa','Elote','Tequila'][(l.product_id - 1) // 5 + 1] AS flavor,
         w.temp_band, w.rainy, sum(l.quantity) AS units, sum(coalesce(l.unit_price * l.quantity, 0)) AS revenue
  FROM _distinct_lines l JOIN t USING (ticket_id) JOIN w USING (sale_date)
  WHERE l.product_id BETWEEN 1 AND 75 GROUP BY 1, 2, 3)
SELECT flavor, temp_band, rainy, CAST(days AS BIGINT) AS days, CAST(units AS BIGINT) AS units,
       round_even(CAST(revenue AS DOUBLE) * 100, 0) / 100 AS revenue,
       round_even(units / days * 100, 0) / 100 AS avg_daily_units
FROM sold JOIN days USING (temp_band, rainy)
