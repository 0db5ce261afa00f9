SELECT ticket_id, any_value(ts) AS ts, any_value(customer_id) AS customer_id,
       any_value(payment_method) AS payment_method, any_value(total) AS total
FROM (SELECT DISTINCT * FROM tickets) GROUP BY ticket_id
