-- needs: _distinct_tickets, customer_profiles
SELECT business_type, CAST(sum(CAST(summary.total_spent AS DECIMAL(30,2))) AS DOUBLE) AS total_spent
FROM customer_profiles GROUP BY business_type ORDER BY business_type
