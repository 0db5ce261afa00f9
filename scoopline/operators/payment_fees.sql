-- needs: enriched_sales, payment_mix
SELECT payment_method, fee_rate, fee_cost, transactions, amount FROM payment_mix ORDER BY fee_cost DESC
