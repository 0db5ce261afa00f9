-- needs: enriched_sales
WITH m AS (
  SELECT payment_method, sum(CAST(total AS DECIMAL(18,2))) AS amt, count(*) AS tx, count(total) AS n
  FROM enriched_sales WHERE payment_method IS NOT NULL GROUP BY payment_method),
r AS (SELECT *, CASE payment_method WHEN 'Tarjeta débito' THEN 0.015 WHEN 'Tarjeta crédito' THEN 0.030
                     WHEN 'QR' THEN 0.010 ELSE 0.0 END::DOUBLE AS rate FROM m)
SELECT payment_method, round_even(CAST(amt AS DOUBLE) * 100, 0) / 100 AS amount, CAST(tx AS BIGINT) AS transactions,
       round_even(CAST(amt AS DOUBLE) / n * 100, 0) / 100 AS avg_ticket,
       round_even(tx * 100.0 / sum(tx) OVER () * 100, 0) / 100 AS tx_share_pct,
       round_even(CAST(amt AS DOUBLE) * 100.0 / CAST(sum(amt) OVER () AS DOUBLE) * 100, 0) / 100 AS amount_share_pct,
       rate AS fee_rate, round_even(CAST(amt AS DOUBLE) * rate * 100, 0) / 100 AS fee_cost
FROM r
