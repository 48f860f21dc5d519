SELECT * FROM hotels
QUALIFY row_number() OVER (
    PARTITION BY hotel_id
    ORDER BY hotel_name DESC, country DESC, destination DESC, market_segment DESC, stars DESC, rooms DESC, active DESC
) = 1
