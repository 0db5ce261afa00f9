-- needs: basket_summary, basket_distribution, basket_by_segment
SELECT 'resumen_global' AS kind, CAST(NULL AS BIGINT) AS lines, CAST(NULL AS VARCHAR) AS segment, avg_lines, avg_units,
       avg_ticket, median_ticket, p25_ticket, p75_ticket, max_ticket, CAST(NULL AS BIGINT) AS baskets,
       CAST(NULL AS DOUBLE) AS basket_share_pct FROM basket_summary
UNION ALL
SELECT 'distribucion_lineas', lines, NULL, NULL, avg_units, avg_ticket, NULL, NULL, NULL, NULL, baskets, basket_share_pct
FROM basket_distribution
UNION ALL
SELECT 'por_segmento', NULL, segment, avg_lines, avg_units, avg_ticket, NULL, NULL, NULL, NULL, NULL, NULL
FROM basket_by_segment
