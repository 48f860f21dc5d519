WITH history AS (
    SELECT * FROM unique_hotels UNION ALL BY NAME SELECT * FROM hotel_changes
), matched AS (
    SELECT * FROM silver_daily_web_metrics
    JOIN history USING (hotel_id)
    WHERE commit_ts IS NULL OR timezone('UTC', commit_ts) < metric_date + 1
    QUALIFY row_number() OVER (PARTITION BY hotel_id, metric_date ORDER BY change_seq DESC NULLS LAST) = 1
)
SELECT hotel_id, metric_date, change_seq, market_segment, rooms AS rooms_total, daily_revenue_eur,
       round((daily_revenue_eur / nullif(rooms, 0))::VARCHAR::DECIMAL(38, 20), 2)::DECIMAL(18, 2)::DOUBLE AS revpar_eur,
       round((daily_revenue_eur * CASE market_segment WHEN 'Beachfront Luxury' THEN 0.62 WHEN 'All-Inclusive' THEN 0.58
           WHEN 'Family Resort' THEN 0.52 WHEN 'Urban' THEN 0.46 WHEN 'Wellness' THEN 0.55 ELSE 0.50 END::DOUBLE
       )::VARCHAR::DECIMAL(38, 20), 2)::DECIMAL(18, 2)::DOUBLE AS gop_proxy_eur
FROM matched
WHERE change_type IS DISTINCT FROM 'DELETE' AND revpar_eur >= 0 AND occupancy_rate * 100 BETWEEN 0 AND 100
