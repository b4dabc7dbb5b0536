-- Booking state per uuid over the whole export.
WITH b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY booked_at) AS rn FROM bookings) WHERE rn = 1),
c AS (SELECT *, upper(trim(status)) AS st, CASE WHEN lower(lob_name) LIKE '%cab%' THEN 'cabs' WHEN lower(lob_name) = 'dom hld' THEN 'dhld'
       WHEN lower(lob_name) = 'intl hld' THEN 'ihld' WHEN lower(lob_name) = 'intl htl' THEN 'ih'
       WHEN lower(lob_name) = 'intl flt' THEN 'if' WHEN lower(lob_name) = 'dom htl' THEN 'dh'
       WHEN lower(lob_name) = 'dom flt' THEN 'df' WHEN lower(lob_name) LIKE '%acme%' THEN 'acme'
       WHEN lower(lob_name) = 'rail' THEN 'rails' WHEN lower(lob_name) LIKE '%bus%' THEN 'bus'
       ELSE lower(lob_name) END AS lob FROM b)
SELECT uuid, count(*) FILTER (WHERE st = 'CONFIRMED') AS n_confirmed, count(*) FILTER (WHERE st = 'CANCELLED') AS n_cancelled,
       max(booked_at) FILTER (WHERE st = 'CONFIRMED') AS last_booked_at,
       arg_max(booking_id, (booked_at, booking_id)) FILTER (WHERE st = 'CONFIRMED') AS last_booking_id,
       arg_max(lob, (booked_at, booking_id)) FILTER (WHERE st = 'CONFIRMED') AS last_lob
FROM c GROUP BY 1
