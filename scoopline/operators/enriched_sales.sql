-- needs: _distinct_tickets, _distinct_lines
SELECT t.ticket_id, t.ts,
       CAST(year(t.ts) AS INTEGER) AS year, CAST(month(t.ts) AS INTEGER) AS month,
       ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre','Noviembre','Diciembre'][month(t.ts)] AS month_name,
       CAST(weekofyear(t.ts) AS INTEGER) AS week, CAST(isodow(t.ts) - 1 AS INTEGER) AS weekday,
       ['Lunes','Martes','Miércoles','Jueves','Viernes','Sábado','Domingo'][isodow(t.ts)] AS day_name,
       CAST(hour(t.ts) AS INTEGER) AS hour,
       t.payment_method, CAST(t.total AS DOUBLE) AS total,
       CAST(coalesce(lc.n, 0) AS BIGINT) AS line_count,
       t.customer_id, c.name AS customer_name, c.segment AS customer_segment,
       c.business_type AS customer_business_type, CAST(c.profile_avg_ticket AS DOUBLE) AS customer_profile_avg_ticket,
       c.favorite_flavor AS customer_favorite_flavor, c.purchase_frequency AS customer_frequency,
       c.location AS customer_location,
       coalesce(CAST(w.temperature AS DOUBLE), 0.0) AS temperature,
       coalesce(CAST(w.precipitation AS DOUBLE), 0.0) AS precipitation,
       coalesce(w.holiday, '') AS holiday
FROM _distinct_tickets t
LEFT JOIN (SELECT ticket_id, count(*) AS n FROM _distinct_lines GROUP BY ticket_id) lc ON lc.ticket_id = t.ticket_id
LEFT JOIN customers c ON c.customer_id = t.customer_id
LEFT JOIN weather w ON w.date = CAST(t.ts AS DATE)
