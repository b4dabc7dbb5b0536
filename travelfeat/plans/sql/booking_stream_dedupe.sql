-- Each booking once, selected columns.
SELECT DISTINCT booking_id, uuid, lob_name, booked_at, amount, status FROM bookings
