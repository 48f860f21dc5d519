SELECT row_number() OVER (ORDER BY round(avg(nps_score), 6) NULLS LAST, hotel_id) AS rank_no,
       hotel_id, hotel_name, market_segment, avg(nps_score) AS avg_nps_score
FROM gold_hotel_daily_kpis
GROUP BY hotel_id, hotel_name, market_segment
