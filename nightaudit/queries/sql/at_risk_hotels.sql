SELECT hotel_id, hotel_name, market_segment,
       avg(nps_score) AS avg_nps_score,
       100.0::DOUBLE * sum(rooms_occupied) / nullif(sum(rooms_total), 0) AS portfolio_occupancy_pct
FROM gold_hotel_daily_kpis
GROUP BY ALL
HAVING round(avg_nps_score, 6) < 55 OR round(portfolio_occupancy_pct, 6) < 50
