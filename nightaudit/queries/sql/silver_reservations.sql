SELECT * FROM checked_reservations WHERE check_in <= check_out AND total_revenue_eur >= 0
