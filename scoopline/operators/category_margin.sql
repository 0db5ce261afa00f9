-- needs: product_catalog
SELECT category, round_even(avg(margin) * 100, 0) / 100 AS avg_margin,
       round_even(avg(margin_ratio) * 100, 0) / 100 AS avg_margin_ratio
FROM product_catalog GROUP BY category ORDER BY avg_margin DESC
