-- needs: enriched_sales, monthly_sales
SELECT month, CAST(year AS VARCHAR) AS year_text, tickets FROM monthly_sales ORDER BY month
