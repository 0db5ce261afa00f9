-- needs: enriched_sales, weekly_sales
SELECT round_even(CAST(sum(CAST(total_sales AS DECIMAL(30,2))) AS DOUBLE) / nullif(sum(tickets), 0) * 100, 0) / 100 AS avg_ticket
FROM weekly_sales WHERE period = '2024-W19' HAVING count(*) > 0
