-- needs: _distinct_tickets, customer_profiles
SELECT CAST(count(*) AS BIGINT) AS customers FROM customer_profiles HAVING count(*) > 0
