-- Latest confirmed booking strictly before each profile snapshot day.
WITH b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY booked_at) AS rn FROM bookings) WHERE rn = 1),
c AS (SELECT uuid, booking_id, booked_at, CAST(booked_at AS DATE) AS day FROM b WHERE upper(trim(status)) = 'CONFIRMED'),
k AS (SELECT DISTINCT uuid, profile_type, lob, date_part FROM user_profiles),
m AS (SELECT k.uuid, k.profile_type, k.lob, k.date_part, c.booking_id, c.booked_at, c.day
      FROM k LEFT JOIN c ON k.uuid = c.uuid AND c.day < k.date_part)
SELECT uuid, profile_type, lob, date_part,
       arg_max(booking_id, (booked_at, booking_id)) AS last_booking_id,
       max(booked_at) AS last_booked_at,
       CAST(date_diff('day', CAST(max(booked_at) AS DATE), date_part) AS INTEGER) AS days_since,
       count(booking_id) AS n_before
FROM m GROUP BY 1, 2, 3, 4
