WITH parts AS (
    SELECT *, regexp_extract(
        file_path, '^hotel_id=([^/]+)/year=(\d{4})/month=(\d\d)/day=(\d\d)/[^/]+$', ['hotel', 'year', 'month', 'day']
    ) AS part
    FROM landed_files
)
SELECT file_path, landed_at, body,
       CASE WHEN part.year > '0000'
            THEN try_cast(concat_ws('-', part.year, part.month, part.day) AS DATE) END AS path_date,
       CASE WHEN path_date IS NOT NULL THEN part.hotel END AS path_hotel_id
FROM parts
