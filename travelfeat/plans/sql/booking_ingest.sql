-- One row per booking with normalised status and booking day.
WITH b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY booked_at) AS rn FROM bookings) WHERE rn = 1)
SELECT booking_id, uuid, profile_type, lob_name, booked_at, CAST(booked_at AS DATE) AS booking_day, travel_date,
       source_city, destination_city, amount, currency, upper(trim(status)) AS status, pax_count
FROM b
