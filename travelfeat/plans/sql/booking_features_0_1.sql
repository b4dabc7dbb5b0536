-- Booking value, recency of any and of the own lob, and six months of bookings per lob, per cohort user.
WITH users AS (SELECT DISTINCT * FROM user_profiles WHERE date_part = DATE '2026-03-01' AND lob = 'df'), b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY booked_at) AS rn FROM bookings) WHERE rn = 1),
c AS (SELECT uuid, CAST(booked_at AS DATE) AS day, amount, currency, CASE WHEN lower(lob_name) LIKE '%cab%' THEN 'cabs' WHEN lower(lob_name) = 'dom hld' THEN 'dhld'
       WHEN lower(lob_name) = 'intl hld' THEN 'ihld' WHEN lower(lob_name) = 'intl htl' THEN 'ih'
       WHEN lower(lob_name) = 'intl flt' THEN 'if' WHEN lower(lob_name) = 'dom htl' THEN 'dh'
       WHEN lower(lob_name) = 'dom flt' THEN 'df' WHEN lower(lob_name) LIKE '%acme%' THEN 'acme'
       WHEN lower(lob_name) = 'rail' THEN 'rails' WHEN lower(lob_name) LIKE '%bus%' THEN 'bus'
       ELSE lower(lob_name) END AS lob,
             CAST(booked_at AS DATE) >= DATE '2025-12-01' AND CAST(booked_at AS DATE) < DATE '2026-03-01' AS recent
      FROM b WHERE upper(trim(status)) = 'CONFIRMED'),
a AS (SELECT uuid, count(*) FILTER (WHERE recent) AS n, avg(amount) FILTER (WHERE recent AND currency = 'INR') AS atv,
             list_sort(list_distinct(list(lob) FILTER (WHERE recent AND lob IS NOT NULL))) AS lobs,
             max(day) FILTER (WHERE day < DATE '2026-03-01') AS last_day
      FROM c GROUP BY 1),
o AS (SELECT uuid, max(day) AS last_day FROM c WHERE lob = 'df' AND day < DATE '2026-03-01' GROUP BY 1),
l AS (SELECT uuid, lob, count(*) AS n FROM c WHERE day >= DATE '2025-09-01' AND day < DATE '2026-03-01' GROUP BY 1, 2),
h AS (SELECT uuid, coalesce(map_from_entries(list((lob, n)) FILTER (WHERE lob IS NOT NULL)), MAP {}) AS lob_counts FROM l GROUP BY 1),
u AS (SELECT DISTINCT uuid, profile_type, lob, date_part FROM users)
SELECT u.uuid, u.profile_type, u.lob, u.date_part, coalesce(a.n, 0) AS count_bookings_last_3_months,
       a.atv AS avg_atv_last_3_months, coalesce(a.lobs, []) AS last_booked_lobs,
       CAST(date_diff('day', a.last_day, DATE '2026-03-01') AS INTEGER) AS user_last_booked_recency,
       CAST(date_diff('day', o.last_day, DATE '2026-03-01') AS INTEGER) AS user_last_lob_booked_recency, h.lob_counts
FROM u LEFT JOIN a USING (uuid) LEFT JOIN o USING (uuid) LEFT JOIN h USING (uuid)
