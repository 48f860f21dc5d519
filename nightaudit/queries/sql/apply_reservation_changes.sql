WITH greatest AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (
        PARTITION BY reservation_id
        ORDER BY hotel_id DESC, booking_ts DESC, check_in DESC, check_out DESC, guests DESC, nights DESC, channel DESC,
                 adr_eur DESC, total_revenue_eur DESC, status DESC
    ) = 1
), newest AS (
    SELECT * FROM reservation_changes
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY change_seq DESC) = 1
)
SELECT * FROM greatest ANTI JOIN newest USING (reservation_id)
UNION ALL
SELECT * EXCLUDE (change_seq, change_type, commit_ts) FROM newest WHERE change_type <> 'DELETE'
