-- needs: _distinct_tickets
WITH t AS (SELECT * FROM _distinct_tickets WHERE ts IS NOT NULL AND customer_id IS NOT NULL),
last AS (SELECT max(CAST(ts AS DATE)) AS d FROM t),
pc AS (SELECT customer_id, max(CAST(ts AS DATE)) AS last_purchase, count(*) AS purchases, sum(total) AS spent
       FROM t GROUP BY customer_id)
SELECT pc.customer_id, c.name, c.segment, pc.last_purchase,
       CAST(date_diff('day', pc.last_purchase, last.d) AS INTEGER) AS days_since_last,
       CAST(pc.purchases AS BIGINT) AS purchases,
       coalesce(round_even(CAST(pc.spent AS DOUBLE) * 100, 0) / 100, 0.0) AS total_spent,
       CASE WHEN date_diff('day', pc.last_purchase, last.d) <= 30 THEN 'activo'
            WHEN date_diff('day', pc.last_purchase, last.d) <= 90 THEN 'en riesgo' ELSE 'perdido' END AS recency_band
FROM pc CROSS JOIN last LEFT JOIN customers c ON c.customer_id = pc.customer_id
