SELECT sum(cancellations)::BIGINT AS total_cancellations,
       avg(nps_score) AS avg_nps_score
FROM gold_hotel_daily_kpis
