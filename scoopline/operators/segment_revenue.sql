-- needs: enriched_sales, segment_performance
SELECT segment, total_revenue FROM segment_performance ORDER BY total_revenue DESC
