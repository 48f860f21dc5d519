SELECT row_number() OVER (ORDER BY round(sum(daily_revenue_eur), 2) DESC, hotel_id) AS rank_no,
       hotel_id, hotel_name, sum(daily_revenue_eur) AS total_revenue_eur
FROM gold_hotel_daily_kpis
GROUP BY hotel_id, hotel_name
QUALIFY rank_no <= 15
