WITH history AS (
    SELECT * FROM unique_hotels UNION ALL BY NAME SELECT DISTINCT * FROM hotel_changes
)
SELECT hotel_id, hotel_name, country, destination, market_segment, stars, rooms, active, change_seq,
       commit_ts AS valid_from,
       lead(commit_ts) OVER (PARTITION BY hotel_id ORDER BY change_seq NULLS FIRST) AS valid_to,
       valid_to IS NULL AS is_current
FROM history
QUALIFY change_type IS DISTINCT FROM 'DELETE'
