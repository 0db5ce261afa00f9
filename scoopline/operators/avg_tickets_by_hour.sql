-- needs: enriched_sales, hourly_traffic
SELECT hour, round_even(avg(avg_tickets) * 10, 0) / 10 AS avg_tickets FROM hourly_traffic GROUP BY hour ORDER BY hour
