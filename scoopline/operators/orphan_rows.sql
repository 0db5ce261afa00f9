-- needs: _distinct_lines, _distinct_tickets
SELECT 'ticket_lines' AS source, 'ticket' AS missing, ticket_id, product_id, flavor_id, ticket_id AS ref_id
FROM _distinct_lines l WHERE NOT EXISTS (SELECT 1 FROM tickets t WHERE t.ticket_id = l.ticket_id)
UNION ALL
SELECT 'ticket_lines', 'product', ticket_id, product_id, flavor_id, product_id
FROM _distinct_lines l WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
UNION ALL
SELECT 'tickets', 'customer', ticket_id, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), customer_id
FROM _distinct_tickets t WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = t.customer_id)
