-- needs: enriched_sales, shift_staffing
SELECT shift, round_even(avg(avg_tickets_shift) * 10, 0) / 10 AS avg_tickets,
       round_even(avg(employees) * 10, 0) / 10 AS avg_employees,
       round_even(avg(tickets_per_employee) * 10, 0) / 10 AS avg_tickets_per_employee
FROM shift_staffing GROUP BY shift ORDER BY avg_tickets DESC
