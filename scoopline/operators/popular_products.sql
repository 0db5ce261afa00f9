-- needs: _distinct_lines, product_catalog, product_performance
SELECT product_id, flavor, units, revenue FROM product_performance ORDER BY units DESC
