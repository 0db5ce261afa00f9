-- needs: enriched_sales, monthly_sales
SELECT month, year, CAST(sum(CAST(total_sales AS DECIMAL(30,2))) AS DOUBLE) AS total_sales FROM monthly_sales
GROUP BY month, year ORDER BY month, year
