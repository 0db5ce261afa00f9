-- needs: enriched_sales
SELECT year, month,
       ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre','Noviembre','Diciembre'][month] AS month_name,
       printf('%d-%02d', year, month) AS period,
       round_even(CAST(sum(CAST(total AS DECIMAL(18,2))) AS DOUBLE) * 100, 0) / 100 AS total_sales,
       CAST(count(*) AS BIGINT) AS tickets,
       round_even(CAST(sum(CAST(total AS DECIMAL(18,2))) AS DOUBLE) / count(total) * 100, 0) / 100 AS avg_ticket,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM enriched_sales WHERE ts IS NOT NULL
GROUP BY year, month
