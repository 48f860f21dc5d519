SELECT 'kpi_counters' AS dataset_name, count(*) AS row_count, sum(total_revenue_eur) AS revenue_eur FROM kpi_counters
UNION ALL SELECT 'revenue_trend', count(*), sum(total_revenue_eur) FROM revenue_trend
UNION ALL SELECT 'occupancy_trend', count(*), NULL FROM occupancy_trend
UNION ALL SELECT 'revpar_vs_adr', count(*), NULL FROM revpar_vs_adr
UNION ALL SELECT 'top_hotels', count(*), sum(total_revenue_eur) FROM top_hotels
UNION ALL SELECT 'segment_summary', count(*), sum(total_revenue_eur) FROM segment_summary
UNION ALL SELECT 'occupancy_by_destination', count(*), NULL FROM occupancy_by_destination
UNION ALL SELECT 'segment_revenue_share', count(*), sum(total_revenue_eur) FROM segment_revenue_share
UNION ALL SELECT 'segment_revpar_adr', count(*), NULL FROM segment_revpar_adr
UNION ALL SELECT 'adr_vs_occupancy', count(*), sum(total_revenue_eur) FROM adr_vs_occupancy
UNION ALL SELECT 'segment_revpar_trend', count(*), NULL FROM segment_revpar_trend
UNION ALL SELECT 'operations_counters', count(*), NULL FROM operations_counters
UNION ALL SELECT 'cancellations_vs_reservations', count(*), NULL FROM cancellations_vs_reservations
UNION ALL SELECT 'nps_by_hotel', count(*), NULL FROM nps_by_hotel
UNION ALL SELECT 'at_risk_hotels', count(*), NULL FROM at_risk_hotels
