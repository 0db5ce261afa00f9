-- needs: _distinct_lines, product_catalog, wholesale_products
SELECT flavor, category, gross_margin, revenue FROM wholesale_products ORDER BY gross_margin DESC
