-- needs: _baskets, basket_by_segment
SELECT segment, avg_ticket, avg_lines, avg_units FROM basket_by_segment
