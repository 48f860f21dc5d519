SELECT sum(daily_revenue_eur) AS total_revenue_eur,
       100.0::DOUBLE * sum(rooms_occupied) / nullif(sum(rooms_total), 0) AS portfolio_occupancy_pct
FROM gold_hotel_daily_kpis
WHERE metric_date >= '2024-05-08'
