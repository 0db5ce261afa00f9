-- needs: enriched_sales, shift_staffing
SELECT shift, round_even(avg(employees) * 10, 0) / 10 AS avg_employees FROM shift_staffing GROUP BY shift ORDER BY shift
