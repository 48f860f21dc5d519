SELECT destination,
       avg(nps_score) AS avg_nps_score
FROM gold_hotel_daily_kpis
WHERE metric_date BETWEEN '2024-05-01' AND '2024-05-31'
GROUP BY ALL
HAVING round(avg_nps_score, 6) < 60
