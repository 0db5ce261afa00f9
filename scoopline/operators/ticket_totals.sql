-- needs: _distinct_lines
SELECT ticket_id, round_even(CAST(sum(coalesce(unit_price * quantity, 0)) AS DOUBLE) * 100, 0) / 100 AS lines_total,
       CAST(count(*) AS BIGINT) AS line_count
FROM _distinct_lines GROUP BY ticket_id
