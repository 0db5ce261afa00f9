-- needs: _baskets
SELECT round_even(avg(lines) * 100, 0) / 100 AS avg_lines, round_even(avg(units) * 100, 0) / 100 AS avg_units,
       round_even(CAST(sum(total) AS DOUBLE) / count(total) * 100, 0) / 100 AS avg_ticket,
       round_even(quantile_cont(CAST(total AS DOUBLE), 0.5) * 100, 0) / 100 AS median_ticket,
       round_even(quantile_cont(CAST(total AS DOUBLE), 0.25) * 100, 0) / 100 AS p25_ticket,
       round_even(quantile_cont(CAST(total AS DOUBLE), 0.75) * 100, 0) / 100 AS p75_ticket,
       round_even(CAST(max(total) AS DOUBLE) * 100, 0) / 100 AS max_ticket
FROM _baskets
