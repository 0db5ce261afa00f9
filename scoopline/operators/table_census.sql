WITH c AS (
  SELECT 'products' AS table_name, count(*) AS row_count FROM products
  UNION ALL SELECT 'customers', count(*) FROM customers
  UNION ALL SELECT 'tickets', count(*) FROM tickets
  UNION ALL SELECT 'ticket_lines', count(*) FROM ticket_lines
  UNION ALL SELECT 'shifts', count(*) FROM shifts
  UNION ALL SELECT 'weather', count(*) FROM weather)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM c
UNION ALL SELECT NULL, CAST(sum(row_count) AS BIGINT) FROM c
