-- needs: monthly_sales, weekly_sales
SELECT 'mensual' AS kind, period, year, month, month_name, CAST(NULL AS INTEGER) AS week,
       total_sales, tickets, avg_ticket, unique_customers FROM monthly_sales
UNION ALL
SELECT 'semanal' AS kind, period, year, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), week,
       total_sales, tickets, avg_ticket, unique_customers FROM weekly_sales
