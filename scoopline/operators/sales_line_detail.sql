-- needs: _distinct_tickets, _distinct_lines
SELECT t.ticket_id, t.ts, CAST(t.total AS DOUBLE) AS total, t.payment_method,
       c.name AS customer_name, c.segment AS customer_segment, c.business_type AS customer_business_type,
       c.location AS customer_location,
       l.product_id, l.flavor_id, l.quantity, CAST(l.unit_price AS DOUBLE) AS unit_price, l.channel,
       p.category, CAST(p.list_price AS DOUBLE) AS list_price, p.ingredients,
       CAST(w.temperature AS DOUBLE) AS temperature, CAST(w.precipitation AS DOUBLE) AS precipitation, w.holiday
FROM _distinct_lines l
JOIN _distinct_tickets t ON t.ticket_id = l.ticket_id
JOIN customers c ON c.customer_id = t.customer_id
JOIN products p ON p.product_id = l.product_id
JOIN weather w ON w.date = CAST(t.ts AS DATE)
