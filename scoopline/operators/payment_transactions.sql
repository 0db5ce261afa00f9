-- needs: enriched_sales, payment_mix
SELECT payment_method, transactions FROM payment_mix ORDER BY transactions DESC
