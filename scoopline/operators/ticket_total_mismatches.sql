-- needs: _distinct_tickets, _distinct_lines
WITH lt AS (SELECT ticket_id, sum(coalesce(unit_price * quantity, 0)) AS s, count(*) AS n FROM _distinct_lines GROUP BY ticket_id)
SELECT t.ticket_id, CAST(t.total AS DOUBLE) AS header_total,
       round_even(CAST(coalesce(lt.s, 0) AS DOUBLE) * 100, 0) / 100 AS lines_total,
       round_even(CAST(t.total - coalesce(lt.s, 0) AS DOUBLE) * 100, 0) / 100 AS difference,
       CAST(coalesce(lt.n, 0) AS BIGINT) AS line_count
FROM _distinct_tickets t LEFT JOIN lt ON lt.ticket_id = t.ticket_id
WHERE t.total IS NULL OR t.total <> coalesce(lt.s, 0)
