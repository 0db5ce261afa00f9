-- needs: _distinct_lines, product_catalog, product_performance
SELECT product_id, flavor, margin_ratio FROM product_performance ORDER BY margin_ratio DESC
