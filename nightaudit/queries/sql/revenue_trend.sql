SELECT metric_date,
       sum(daily_revenue_eur) AS total_revenue_eur
FROM gold_hotel_daily_kpis
GROUP BY ALL
