-- needs: _distinct_lines, product_catalog, wholesale_products
SELECT product_id, flavor, avg_quantity, tickets FROM wholesale_products ORDER BY avg_quantity DESC
