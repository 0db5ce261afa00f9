-- needs: enriched_sales, shift_staffing, monthly_sales
WITH l AS (SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
                  sum(CAST(shift_cost AS DECIMAL(18,2))) AS c, count(*) FILTER (WHERE employees > 0) AS staffed
           FROM shift_staffing GROUP BY 1, 2),
j AS (SELECT l.year, l.month, coalesce(round_even(CAST(l.c AS DOUBLE) * 100, 0) / 100, 0.0) AS labor_cost,
             CAST(l.staffed AS BIGINT) AS staffed_shifts, coalesce(m.total_sales, 0.0) AS revenue
      FROM l LEFT JOIN monthly_sales m ON m.year = l.year AND m.month = l.month)
SELECT year, month, labor_cost, staffed_shifts, revenue,
       CASE WHEN revenue <> 0 THEN round_even(labor_cost / revenue * 10000, 0) / 10000 END AS labor_share
FROM j
