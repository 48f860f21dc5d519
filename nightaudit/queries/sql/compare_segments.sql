SELECT market_segment,
       100.0::DOUBLE * sum(rooms_occupied) / nullif(sum(rooms_total), 0) AS portfolio_occupancy_pct
FROM gold_hotel_daily_kpis
WHERE metric_date BETWEEN '2024-01-01' AND '2024-03-31' AND market_segment IN ('All-Inclusive', 'Family Resort')
GROUP BY ALL
