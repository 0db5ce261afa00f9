-- needs: enriched_sales
SELECT payment_method, weekday,
       coalesce(round_even(CAST(sum(CAST(total AS DECIMAL(18,2))) AS DOUBLE) * 100, 0) / 100, 0.0) AS revenue,
       CAST(count(*) AS BIGINT) AS tickets
FROM enriched_sales GROUP BY payment_method, weekday ORDER BY payment_method, weekday
