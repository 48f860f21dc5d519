SELECT market_segment, metric_date,
       sum(daily_revenue_eur) / nullif(sum(rooms_total), 0) AS portfolio_revpar_eur
FROM gold_hotel_daily_kpis
GROUP BY ALL
