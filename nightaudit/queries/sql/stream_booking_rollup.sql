WITH dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(check_in, '\d{4}-\d\d-\d\d') AND check_in >= '0001'
            THEN try_cast(check_in AS DATE) END AS check_in,
        CASE WHEN regexp_full_match(check_out, '\d{4}-\d\d-\d\d') AND check_out >= '0001'
            THEN try_cast(check_out AS DATE) END AS check_out
    )
    FROM apply_reservation_changes
    WHERE status <> 'CANCELLED'
)
SELECT hotel_id, check_in AS metric_date, sum(total_revenue_eur) AS booked_revenue_eur,
       count(DISTINCT reservation_id) AS reservations_count, avg(adr_eur) AS avg_booking_adr_eur
FROM dated
WHERE check_in <= check_out AND total_revenue_eur >= 0
GROUP BY ALL
