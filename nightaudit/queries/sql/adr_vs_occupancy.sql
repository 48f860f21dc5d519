SELECT hotel_id, hotel_name, market_segment,
       avg(adr_eur) AS avg_adr_eur,
       100.0::DOUBLE * sum(rooms_occupied) / nullif(sum(rooms_total), 0) AS portfolio_occupancy_pct,
       sum(daily_revenue_eur) AS total_revenue_eur
FROM gold_hotel_daily_kpis
GROUP BY ALL
