-- needs: _distinct_tickets, customer_profiles
SELECT segment, CAST(count(*) AS BIGINT) AS customers FROM customer_profiles GROUP BY segment ORDER BY customers DESC
