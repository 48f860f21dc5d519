WITH yesterday AS (
    SELECT hotel_id, daily_revenue_eur, occupancy_pct, revpar_eur
    FROM gold_hotel_daily_kpis
    WHERE metric_date = '2024-06-06'
), usual AS (
    SELECT hotel_id, avg(daily_revenue_eur) AS usual_revenue_eur
    FROM gold_hotel_daily_kpis
    WHERE DATE '2024-06-06' - metric_date IN (7, 14, 21, 28)
    GROUP BY ALL
)
SELECT hotel_id, hotel_name, market_segment, yesterday.hotel_id IS NOT NULL AS reported, daily_revenue_eur,
       occupancy_pct, revpar_eur, usual_revenue_eur,
       100 * daily_revenue_eur / nullif(usual_revenue_eur, 0) AS pct_of_usual
FROM silver_hotels
LEFT JOIN yesterday USING (hotel_id)
LEFT JOIN usual USING (hotel_id)
WHERE active
