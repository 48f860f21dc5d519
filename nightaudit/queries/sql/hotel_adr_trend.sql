SELECT metric_date,
       avg(adr_eur) AS avg_adr_eur
FROM gold_hotel_daily_kpis
WHERE hotel_id = 'H-1000000'
GROUP BY ALL
