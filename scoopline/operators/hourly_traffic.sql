-- needs: enriched_sales
WITH e AS (SELECT * FROM enriched_sales WHERE ts IS NOT NULL),
days AS (SELECT weekday, count(DISTINCT CAST(ts AS DATE)) AS d FROM e GROUP BY weekday),
cells AS (
  SELECT e.hour, e.weekday, any_value(e.day_name) AS day_name, count(*) AS total_tickets,
         sum(CAST(total AS DECIMAL(18,2))) AS s, count(total) AS n, any_value(days.d) AS d
  FROM e JOIN days USING (weekday) GROUP BY e.hour, e.weekday),
r AS (SELECT *, round_even(total_tickets / d * 100, 0) / 100 AS avg_tickets FROM cells),
q AS (SELECT quantile_cont(avg_tickets, 0.75) AS p75, quantile_cont(avg_tickets, 0.5) AS p50 FROM r)
SELECT hour, weekday, day_name, avg_tickets, CAST(total_tickets AS BIGINT) AS total_tickets,
       round_even(CAST(s AS DOUBLE) * 100, 0) / 100 AS total_revenue,
       round_even(CAST(s AS DOUBLE) / n * 100, 0) / 100 AS avg_ticket,
       CASE WHEN avg_tickets >= p75 THEN 'Hora pico' WHEN avg_tickets >= p50 THEN 'Hora normal' ELSE 'Hora baja' END AS classification
FROM r, q
