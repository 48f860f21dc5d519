SELECT hotel_id, metric_date,
       concat_ws(',',
           if(original.adr_eur IS DISTINCT FROM latest.adr_eur, 'adr_eur', NULL),
           if(original.cancellations IS DISTINCT FROM latest.cancellations, 'cancellations', NULL),
           if(original.daily_revenue_eur IS DISTINCT FROM latest.daily_revenue_eur, 'daily_revenue_eur', NULL),
           if(original.nps_responses IS DISTINCT FROM latest.nps_responses, 'nps_responses', NULL),
           if(original.nps_score IS DISTINCT FROM latest.nps_score, 'nps_score', NULL),
           if(original.occupancy_rate IS DISTINCT FROM latest.occupancy_rate, 'occupancy_rate', NULL),
           if(original.rooms_occupied IS DISTINCT FROM latest.rooms_occupied, 'rooms_occupied', NULL),
           if(original.rooms_total IS DISTINCT FROM latest.rooms_total, 'rooms_total', NULL),
           if(original.walkins IS DISTINCT FROM latest.walkins, 'walkins', NULL)
       ) AS changed_fields,
       original.landed_at AS first_landed_at, latest.landed_at AS latest_landed_at,
       original.daily_revenue_eur AS first_revenue_eur, latest.daily_revenue_eur AS latest_revenue_eur,
       latest.daily_revenue_eur - original.daily_revenue_eur AS revenue_change_eur
FROM silver_daily_web_metrics AS original
JOIN latest_payload_per_day AS latest USING (hotel_id, metric_date)
WHERE changed_fields <> ''
