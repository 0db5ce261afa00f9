SELECT product_id,
       CASE WHEN product_id BETWEEN 1 AND 75 THEN
         ['Vainilla','Chocolate','Fresa','Mango','Limón','Pistache','Nuez','Cajeta','Guanábana','Mamey','Tamarindo','Coco','Frambuesa','Elote','Tequila'][(product_id - 1) // 5 + 1]
       END AS flavor,
       category, CAST(unit_cost AS DOUBLE) AS unit_cost, CAST(list_price AS DOUBLE) AS list_price, ingredients,
       CASE WHEN list_price <> 0 THEN round_even(CAST(list_price - unit_cost AS DOUBLE) / CAST(list_price AS DOUBLE) * 10000, 0) / 10000 END AS margin_ratio,
       round_even(CAST(list_price - unit_cost AS DOUBLE) * 100, 0) / 100 AS margin
FROM products
