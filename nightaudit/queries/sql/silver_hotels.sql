SELECT * REPLACE (trim(hotel_name, ' ') AS hotel_name) FROM unique_hotels
