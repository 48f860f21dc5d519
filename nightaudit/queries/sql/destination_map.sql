SELECT destination, country_iso2, country_iso3, country_name, lat, lon, count(DISTINCT hotel_id) AS hotel_count,
       sum(daily_revenue_eur) AS total_revenue_eur,
       sum(daily_revenue_eur) / nullif(sum(rooms_total), 0) AS portfolio_revpar_eur
FROM gold_hotel_daily_kpis
LEFT JOIN destinations_geo USING (destination)
GROUP BY ALL
