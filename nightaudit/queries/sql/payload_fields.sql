SELECT * FROM (VALUES
    ('hotel_id', 'string'), ('metric_date', 'string'), ('rooms_total', 'bigint'), ('rooms_occupied', 'bigint'),
    ('occupancy_rate', 'double'), ('adr_eur', 'double'), ('daily_revenue_eur', 'double'), ('walkins', 'bigint'),
    ('cancellations', 'bigint'), ('nps_responses', 'bigint'), ('nps_score', 'double'), ('source_endpoint', 'string'),
    ('ingested_at', 'string')
) AS field(field_name, expected_kind)
