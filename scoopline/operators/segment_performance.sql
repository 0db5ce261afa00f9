-- needs: enriched_sales
WITH s AS (
  SELECT customer_segment AS segment, sum(CAST(total AS DECIMAL(18,2))) AS rev, count(*) AS tickets,
         count(total) AS n, count(DISTINCT customer_id) AS uc
  FROM enriched_sales WHERE customer_segment IS NOT NULL GROUP BY customer_segment),
p AS (SELECT segment, count(*) AS customers, sum(profile_avg_ticket) AS ps, count(profile_avg_ticket) AS pn
      FROM customers WHERE segment IS NOT NULL GROUP BY segment)
SELECT s.segment, round_even(CAST(rev AS DOUBLE) * 100, 0) / 100 AS total_revenue,
       CAST(tickets AS BIGINT) AS tickets, round_even(CAST(rev AS DOUBLE) / n * 100, 0) / 100 AS avg_ticket,
       CAST(uc AS BIGINT) AS unique_customers, CAST(p.customers AS BIGINT) AS customers,
       round_even(CAST(rev AS DOUBLE) * 100.0 / CAST(sum(rev) OVER () AS DOUBLE) * 100, 0) / 100 AS revenue_share_pct,
       round_even(CAST(p.ps AS DOUBLE) / p.pn * 100, 0) / 100 AS profile_avg_ticket
FROM s LEFT JOIN p ON p.segment = s.segment
