SELECT DISTINCT * FROM ticket_lines
