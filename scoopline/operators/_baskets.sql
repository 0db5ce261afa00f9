-- needs: _distinct_lines, _distinct_tickets
SELECT b.ticket_id, t.customer_id, CAST(b.lines AS BIGINT) AS lines, CAST(b.units AS BIGINT) AS units, t.total
FROM (SELECT ticket_id, count(*) AS lines, coalesce(sum(quantity), 0) AS units FROM _distinct_lines GROUP BY ticket_id) b
LEFT JOIN _distinct_tickets t ON t.ticket_id = b.ticket_id
