WITH months AS (
    SELECT hotel_id, destination, date_trunc('month', metric_date)::DATE AS month_start,
           sum(daily_revenue_eur) AS revenue, sum(rooms_total) AS rooms
    FROM gold_hotel_daily_kpis
    WHERE destination IS NOT NULL
    GROUP BY ALL
)
SELECT own.hotel_id, own.destination, own.month_start, own.revenue / nullif(own.rooms, 0) AS revpar_eur,
       sum(other.revenue) / nullif(sum(other.rooms), 0) AS others_revpar_eur,
       100 * revpar_eur / nullif(others_revpar_eur, 0) AS revpar_index
FROM months AS own
LEFT JOIN months AS other
    ON other.destination = own.destination AND other.month_start = own.month_start AND other.hotel_id <> own.hotel_id
GROUP BY own.hotel_id, own.destination, own.month_start, own.revenue, own.rooms
