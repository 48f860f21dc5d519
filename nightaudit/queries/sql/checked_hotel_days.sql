-- Amounts go through text so that their shortest decimal form is what gets rounded.
SELECT hotel_id, metric_date, hotel_name, country, destination, market_segment, stars, rooms AS rooms_total,
       rooms_occupied, occupancy_rate * 100 AS occupancy_pct, adr_eur, daily_revenue_eur,
       round((daily_revenue_eur / nullif(rooms, 0))::VARCHAR::DECIMAL(38, 20), 2)::DECIMAL(18, 2)::DOUBLE AS revpar_eur,
       walkins, cancellations, nps_responses, nps_score,
       coalesce(booked_revenue_eur, 0) AS booked_revenue_eur, coalesce(reservations_count, 0) AS reservations_count,
       round((daily_revenue_eur * CASE market_segment WHEN 'Beachfront Luxury' THEN 0.62 WHEN 'All-Inclusive' THEN 0.58
           WHEN 'Family Resort' THEN 0.52 WHEN 'Urban' THEN 0.46 WHEN 'Wellness' THEN 0.55 ELSE 0.50 END::DOUBLE
       )::VARCHAR::DECIMAL(38, 20), 2)::DECIMAL(18, 2)::DOUBLE AS gop_proxy_eur,
       _file_path, landed_at
FROM silver_daily_web_metrics
LEFT JOIN silver_hotels USING (hotel_id)
LEFT JOIN booking_rollup USING (hotel_id, metric_date)
