SELECT DATE '2024-05-01' AS month_start,
       avg(revpar_eur) AS avg_revpar_eur
FROM gold_hotel_daily_kpis
WHERE metric_date BETWEEN '2024-05-01' AND '2024-05-31'
