WITH nights AS (
    SELECT hotel_id, check_in + unnest(range(greatest(check_out - check_in, 1)))::INTEGER AS stay_date, guests,
           total_revenue_eur / greatest(check_out - check_in, 1) AS share
    FROM silver_reservations
)
SELECT hotel_id, stay_date, count(*) AS rooms_booked, sum(coalesce(guests, 0))::BIGINT AS guests,
       sum(share) AS night_revenue_eur
FROM nights
GROUP BY ALL
