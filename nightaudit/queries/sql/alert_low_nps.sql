SELECT hotel_id, date_trunc('week', metric_date)::DATE AS week_start,
       avg(nps_score) AS avg_nps_score
FROM gold_hotel_daily_kpis
GROUP BY ALL
HAVING round(avg_nps_score, 6) < 50
