-- needs: enriched_sales, monthly_sales
SELECT year, month, CAST(row_number() OVER w - 1 AS INTEGER) AS t,
       sin(2.0 * pi() * month / 12.0) AS sin12, cos(2.0 * pi() * month / 12.0) AS cos12,
       lag(total_sales, 1) OVER w AS lag1, lag(total_sales, 12) OVER w AS lag12, total_sales, tickets
FROM monthly_sales WINDOW w AS (ORDER BY year, month)
