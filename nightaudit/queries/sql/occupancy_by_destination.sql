SELECT destination,
       100.0::DOUBLE * sum(rooms_occupied) / nullif(sum(rooms_total), 0) AS portfolio_occupancy_pct
FROM gold_hotel_daily_kpis
GROUP BY ALL
