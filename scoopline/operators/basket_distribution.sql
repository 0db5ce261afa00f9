-- needs: _baskets
SELECT lines, CAST(count(*) AS BIGINT) AS baskets,
       round_even(count(*) * 100.0 / sum(count(*)) OVER () * 100, 0) / 100 AS basket_share_pct,
       round_even(CAST(sum(total) AS DOUBLE) / count(total) * 100, 0) / 100 AS avg_ticket,
       round_even(avg(units) * 100, 0) / 100 AS avg_units
FROM _baskets GROUP BY lines
