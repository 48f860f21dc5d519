SELECT hotel_id, metric_date, check_name, reported, expected
FROM silver_daily_web_metrics
LEFT JOIN silver_hotels USING (hotel_id), (VALUES
    ('capacity', rooms_total::DOUBLE, rooms::DOUBLE, 0::DOUBLE),
    ('occupancy', occupancy_rate, rooms_occupied / nullif(rooms_total, 0), 0.001),
    ('revenue', daily_revenue_eur, rooms_occupied * adr_eur, 1)
) AS checks(check_name, reported, expected, allowance)
WHERE round(abs(reported - expected), 6) > allowance
