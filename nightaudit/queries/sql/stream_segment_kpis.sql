SELECT market_segment, metric_date, count(*) AS hotels_reporting,
       sum(daily_revenue_eur) AS total_revenue_eur,
       100.0::DOUBLE * sum(rooms_occupied) / nullif(sum(rooms_total), 0) AS portfolio_occupancy_pct,
       sum(daily_revenue_eur) / nullif(sum(rooms_total), 0) AS portfolio_revpar_eur
FROM gold_hotel_daily_kpis
GROUP BY ALL
