-- needs: product_catalog
SELECT flavor, round_even(avg(margin_ratio) * 100, 0) / 100 AS avg_margin_ratio FROM product_catalog
GROUP BY flavor ORDER BY avg_margin_ratio DESC
