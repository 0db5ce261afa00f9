-- needs: enriched_sales, weekly_sales
SELECT CAST(sum(tickets) AS BIGINT) AS tickets FROM weekly_sales WHERE period = '2024-W19' HAVING count(*) > 0
