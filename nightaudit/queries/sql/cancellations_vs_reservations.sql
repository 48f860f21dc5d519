SELECT metric_date,
       sum(cancellations)::BIGINT AS total_cancellations,
       sum(reservations_count)::BIGINT AS total_reservations
FROM gold_hotel_daily_kpis
GROUP BY ALL
