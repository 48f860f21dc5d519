WITH entries AS (
    SELECT hotel_id, metric_date, 1 AS gold_day, daily_revenue_eur AS reported, 0 AS booked, 0 AS stays,
           false AS unmatched
    FROM gold_hotel_daily_kpis
    UNION ALL
    SELECT hotel_id, metric_date, 0, 0, bookings.booked_revenue_eur, bookings.reservations_count, gold.hotel_id IS NULL
    FROM booking_rollup AS bookings
    LEFT JOIN gold_hotel_daily_kpis AS gold USING (hotel_id, metric_date)
)
SELECT hotel_id, date_trunc('month', metric_date)::DATE AS month_start, sum(gold_day)::BIGINT AS gold_days,
       sum(reported) AS reported_revenue_eur, sum(booked) AS booked_revenue_eur,
       sum(stays)::BIGINT AS reservations_count,
       sum(if(unmatched, booked, 0)) AS unmatched_revenue_eur,
       sum(if(unmatched, stays, 0))::BIGINT AS unmatched_reservations,
       sum(booked) / nullif(sum(reported), 0) AS booked_share
FROM entries
GROUP BY ALL
