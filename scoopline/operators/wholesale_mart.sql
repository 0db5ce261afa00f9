-- needs: wholesale_products, wholesale_customers
SELECT 'por_producto' AS kind, rank, product_id, flavor, category, units, revenue, gross_margin, tickets, avg_quantity,
       CAST(NULL AS BIGINT) AS customer_id, CAST(NULL AS VARCHAR) AS name, CAST(NULL AS VARCHAR) AS segment,
       CAST(NULL AS VARCHAR) AS business_type, CAST(NULL AS VARCHAR) AS purchase_frequency,
       CAST(NULL AS DOUBLE) AS total_spent, CAST(NULL AS BIGINT) AS orders, CAST(NULL AS DOUBLE) AS avg_ticket
FROM wholesale_products
UNION ALL
SELECT 'por_cliente', rank, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       customer_id, name, segment, business_type, purchase_frequency, total_spent, orders, avg_ticket
FROM wholesale_customers
