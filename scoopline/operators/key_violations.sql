SELECT ticket_id, product_id, flavor_id, CAST(count(*) AS BIGINT) AS rows
FROM ticket_lines GROUP BY ticket_id, product_id, flavor_id
HAVING count(*) > 1 OR ticket_id IS NULL OR product_id IS NULL OR flavor_id IS NULL
