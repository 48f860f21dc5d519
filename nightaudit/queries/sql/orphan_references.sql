WITH used AS (
    SELECT 'silver_reservations' AS source_table, hotel_id, total_revenue_eur AS revenue FROM silver_reservations
    UNION ALL SELECT 'silver_daily_web_metrics', hotel_id, daily_revenue_eur FROM silver_daily_web_metrics
    UNION ALL SELECT 'control_endpoints', hotel_id, NULL FROM control_endpoints
), unknown AS (
    SELECT source_table, hotel_id, count(*) AS row_count, sum(revenue) AS revenue_eur
    FROM used
    ANTI JOIN hotels USING (hotel_id)
    GROUP BY ALL
)
SELECT *, (
    SELECT min(hotels.hotel_id) FROM hotels
    WHERE translate(trim(hotels.hotel_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        = translate(trim(unknown.hotel_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
) AS likely_hotel_id
FROM unknown
