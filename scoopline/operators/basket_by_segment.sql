-- needs: _baskets
SELECT c.segment, round_even(avg(b.lines) * 100, 0) / 100 AS avg_lines, round_even(avg(b.units) * 100, 0) / 100 AS avg_units,
       round_even(CAST(sum(b.total) AS DOUBLE) / count(b.total) * 100, 0) / 100 AS avg_ticket
FROM _baskets b JOIN customers c ON c.customer_id = b.customer_id
WHERE c.segment IS NOT NULL GROUP BY c.segment
