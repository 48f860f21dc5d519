SELECT row_number() OVER (
           ORDER BY reservation_id NULLS FIRST, hotel_id NULLS FIRST, booking_ts NULLS FIRST, check_in NULLS FIRST,
                    check_out NULLS FIRST, guests NULLS FIRST, nights NULLS FIRST, channel NULLS FIRST,
                    adr_eur NULLS FIRST, total_revenue_eur NULLS FIRST, status NULLS FIRST
       ) AS row_no, *
FROM reservations
QUALIFY row_no <= 10
