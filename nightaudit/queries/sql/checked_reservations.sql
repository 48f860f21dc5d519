WITH greatest AS (
    SELECT * FROM reservations WHERE status <> 'CANCELLED'
    QUALIFY row_number() OVER (
        PARTITION BY reservation_id
        ORDER BY hotel_id DESC, booking_ts DESC, check_in DESC, check_out DESC, guests DESC, nights DESC, channel DESC,
                 adr_eur DESC, total_revenue_eur DESC, status DESC
    ) = 1
)
SELECT * REPLACE (
    CASE WHEN regexp_full_match(check_in, '\d{4}-\d\d-\d\d') AND check_in >= '0001'
        THEN try_cast(check_in AS DATE) END AS check_in,
    CASE WHEN regexp_full_match(check_out, '\d{4}-\d\d-\d\d') AND check_out >= '0001'
        THEN try_cast(check_out AS DATE) END AS check_out
)
FROM greatest
