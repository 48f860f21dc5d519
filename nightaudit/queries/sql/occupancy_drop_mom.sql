WITH months AS (
    SELECT hotel_id, date_trunc('month', metric_date)::DATE AS month_start, hotel_name,
           100.0::DOUBLE * sum(rooms_occupied) / nullif(sum(rooms_total), 0) AS occupancy_pct
    FROM gold_hotel_daily_kpis
    GROUP BY ALL
)
SELECT later.*, earlier.occupancy_pct AS previous_occupancy_pct,
       100 * (earlier.occupancy_pct - later.occupancy_pct) / earlier.occupancy_pct AS drop_pct
FROM months AS later
JOIN months AS earlier
    ON earlier.hotel_id = later.hotel_id AND earlier.month_start = later.month_start - INTERVAL 1 MONTH
WHERE earlier.occupancy_pct > 0 AND round(drop_pct, 6) > 10
