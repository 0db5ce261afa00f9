-- needs: _distinct_lines, product_catalog, wholesale_products
SELECT flavor, category, units, revenue FROM wholesale_products ORDER BY units DESC
