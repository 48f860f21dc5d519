-- Each table gets a placeholder, so that its rules are listed even when it is empty.
SELECT 'silver_hotels' AS table_name, hotel_id AS row_key, hotel_id, is_row, rule.*
FROM (SELECT *, true AS is_row FROM silver_hotels UNION ALL BY NAME SELECT false AS is_row), (VALUES
    ('hotel_id_not_null', 'fail', hotel_id IS NOT NULL),
    ('country_set', 'warn', country IS NOT NULL),
    ('rooms_positive', 'warn', rooms > 0)
) AS rule(rule_name, rule_action, outcome)
UNION ALL
SELECT 'silver_reservations' AS table_name, reservation_id AS row_key, hotel_id, is_row, rule.*
FROM (SELECT *, true AS is_row FROM checked_reservations UNION ALL BY NAME SELECT false AS is_row), (VALUES
    ('valid_dates', 'drop', check_in <= check_out),
    ('positive_revenue', 'drop', total_revenue_eur >= 0),
    ('known_channel', 'warn', channel IN ('DIRECT', 'BOOKING', 'EXPEDIA', 'HOTELBEDS', 'TUI', 'TRAVEL_AGENT'))
) AS rule(rule_name, rule_action, outcome)
UNION ALL
SELECT 'silver_daily_web_metrics' AS table_name, _file_path AS row_key, hotel_id, is_row, rule.*
FROM (SELECT *, true AS is_row FROM first_payloads UNION ALL BY NAME SELECT false AS is_row), (VALUES
    ('hotel_id_set', 'drop', hotel_id IS NOT NULL),
    ('metric_date_set', 'drop', metric_date IS NOT NULL),
    ('occupancy_range', 'warn', occupancy_rate BETWEEN 0 AND 1)
) AS rule(rule_name, rule_action, outcome)
UNION ALL
SELECT 'gold_hotel_daily_kpis' AS table_name, _file_path AS row_key, hotel_id, is_row, rule.*
FROM (SELECT *, true AS is_row FROM checked_hotel_days UNION ALL BY NAME SELECT false AS is_row), (VALUES
    ('revpar_non_neg', 'drop', revpar_eur >= 0),
    ('occupancy_pct_range', 'drop', occupancy_pct BETWEEN 0 AND 100)
) AS rule(rule_name, rule_action, outcome)
