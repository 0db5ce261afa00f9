-- needs: _distinct_lines, product_catalog, product_performance
SELECT category, CAST(sum(CAST(revenue AS DECIMAL(30,2))) AS DOUBLE) AS revenue FROM product_performance
GROUP BY category ORDER BY revenue, category
