SELECT 'revpar_last_month' AS question, 'avg_revpar_eur' AS measure_name, NULL AS subject, month_start AS period,
       NULL AS rank_no, avg_revpar_eur AS measure_value
FROM revpar_last_month
UNION ALL
SELECT 'top_hotels_this_week', measure_name, hotel_id, NULL, rank_no, measure_value FROM top_hotels_this_week
UNION ALL
SELECT 'compare_segments', 'portfolio_occupancy_pct', market_segment, NULL, NULL, portfolio_occupancy_pct
FROM compare_segments
UNION ALL
SELECT 'low_nps_destinations', 'avg_nps_score', destination, NULL, NULL, avg_nps_score FROM low_nps_destinations
UNION ALL
SELECT 'hotel_adr_trend', 'avg_adr_eur', NULL, metric_date, NULL, avg_adr_eur FROM hotel_adr_trend
UNION ALL
SELECT 'gop_by_country', 'total_gop_proxy_eur', country, NULL, NULL, total_gop_proxy_eur FROM gop_by_country
UNION ALL
SELECT 'occupancy_drop_mom', 'drop_pct', hotel_id, month_start, NULL, drop_pct FROM occupancy_drop_mom
