SELECT metric_date,
       sum(daily_revenue_eur) / nullif(sum(rooms_total), 0) AS portfolio_revpar_eur,
       avg(adr_eur) AS avg_adr_eur
FROM gold_hotel_daily_kpis
GROUP BY ALL
