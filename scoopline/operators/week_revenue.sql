-- needs: enriched_sales, weekly_sales
SELECT CAST(sum(CAST(total_sales AS DECIMAL(30,2))) AS DOUBLE) AS revenue FROM weekly_sales WHERE period = '2024-W19' HAVING count(*) > 0
