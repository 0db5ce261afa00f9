-- needs: _distinct_tickets, _distinct_lines
WITH t AS (SELECT ticket_id, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month
           FROM _distinct_tickets WHERE ts IS NOT NULL),
c AS (SELECT t.year, t.month, l.channel, sum(coalesce(l.unit_price * l.quantity, 0)) AS revenue,
             sum(l.quantity) AS units, count(*) AS lines
      FROM _distinct_lines l JOIN t USING (ticket_id) GROUP BY 1, 2, 3)
SELECT year, month, channel, round_even(CAST(revenue AS DOUBLE) * 100, 0) / 100 AS revenue,
       CAST(units AS BIGINT) AS units, CAST(lines AS BIGINT) AS lines,
       round_even(CAST(revenue AS DOUBLE) * 100.0 / CAST(sum(revenue) OVER (PARTITION BY year, month) AS DOUBLE) * 100, 0) / 100 AS revenue_share_pct
FROM c
