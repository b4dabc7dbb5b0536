-- 1 when the user books a domestic flight within two weeks from the run date.
WITH users AS (SELECT DISTINCT * FROM user_profiles WHERE date_part = DATE '2026-03-01' AND lob = 'df'),
h AS (SELECT DISTINCT uuid FROM bookings
      WHERE upper(trim(status)) = 'CONFIRMED' AND (CASE WHEN lower(lob_name) LIKE '%cab%' THEN 'cabs' WHEN lower(lob_name) = 'dom hld' THEN 'dhld'
       WHEN lower(lob_name) = 'intl hld' THEN 'ihld' WHEN lower(lob_name) = 'intl htl' THEN 'ih'
       WHEN lower(lob_name) = 'intl flt' THEN 'if' WHEN lower(lob_name) = 'dom htl' THEN 'dh'
       WHEN lower(lob_name) = 'dom flt' THEN 'df' WHEN lower(lob_name) LIKE '%acme%' THEN 'acme'
       WHEN lower(lob_name) = 'rail' THEN 'rails' WHEN lower(lob_name) LIKE '%bus%' THEN 'bus'
       ELSE lower(lob_name) END) = 'df'
        AND CAST(booked_at AS DATE) >= DATE '2026-03-01' AND CAST(booked_at AS DATE) < DATE '2026-03-15')
SELECT u.uuid, u.profile_type, CASE WHEN h.uuid IS NOT NULL THEN 1 ELSE 0 END AS label
FROM (SELECT DISTINCT uuid, profile_type FROM users) u LEFT JOIN h USING (uuid)
