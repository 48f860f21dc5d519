WITH week AS (
    SELECT hotel_id, hotel_name,
           sum(daily_revenue_eur) AS total_revenue_eur,
           sum(daily_revenue_eur) / nullif(sum(rooms_total), 0) AS portfolio_revpar_eur
    FROM gold_hotel_daily_kpis
    WHERE metric_date BETWEEN '2024-06-03' AND '2024-06-07'
    GROUP BY ALL
)
SELECT measure_name,
       row_number() OVER (PARTITION BY measure_name ORDER BY round(measure_value, 6) DESC, hotel_id) AS rank_no,
       hotel_id, hotel_name, measure_value
FROM week UNPIVOT (measure_value FOR measure_name IN (total_revenue_eur, portfolio_revpar_eur))
QUALIFY rank_no <= 5
