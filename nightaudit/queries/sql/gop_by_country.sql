SELECT country,
       sum(gop_proxy_eur) AS total_gop_proxy_eur
FROM gold_hotel_daily_kpis
GROUP BY ALL
