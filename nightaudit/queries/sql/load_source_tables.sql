SELECT 'hotels' AS table_name, count(*) AS row_count, count(DISTINCT hotel_id) AS key_count,
       (SELECT list_sum([*columns(*)])::BIGINT FROM (SELECT count(*) - count(columns(*)) FROM hotels))
           AS null_cells
FROM hotels
UNION ALL
SELECT 'destinations_geo' AS table_name, count(*) AS row_count, count(DISTINCT destination) AS key_count,
       (SELECT list_sum([*columns(*)])::BIGINT FROM (SELECT count(*) - count(columns(*)) FROM destinations_geo))
           AS null_cells
FROM destinations_geo
UNION ALL
SELECT 'reservations' AS table_name, count(*) AS row_count, count(DISTINCT reservation_id) AS key_count,
       (SELECT list_sum([*columns(*)])::BIGINT FROM (SELECT count(*) - count(columns(*)) FROM reservations))
           AS null_cells
FROM reservations
UNION ALL
SELECT 'control_endpoints' AS table_name, count(*) AS row_count, count(DISTINCT hotel_id) AS key_count,
       (SELECT list_sum([*columns(*)])::BIGINT FROM (SELECT count(*) - count(columns(*)) FROM control_endpoints))
           AS null_cells
FROM control_endpoints
