SELECT * FROM first_payloads WHERE hotel_id IS NOT NULL AND metric_date IS NOT NULL
