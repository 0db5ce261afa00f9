-- needs: _baskets, basket_summary, basket_distribution, basket_by_segment, ticket_composition_mart
SELECT * FROM ticket_composition_mart WHERE kind = 'distribucion_lineas' ORDER BY lines
