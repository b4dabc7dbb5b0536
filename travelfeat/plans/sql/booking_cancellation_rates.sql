-- Monthly cancellation share and refunded value per lob.
WITH b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY booked_at) AS rn FROM bookings) WHERE rn = 1)
SELECT CAST(date_trunc('month', CAST(booked_at AS DATE)) AS DATE) AS month, CASE WHEN lower(lob_name) LIKE '%cab%' THEN 'cabs' WHEN lower(lob_name) = 'dom hld' THEN 'dhld'
       WHEN lower(lob_name) = 'intl hld' THEN 'ihld' WHEN lower(lob_name) = 'intl htl' THEN 'ih'
       WHEN lower(lob_name) = 'intl flt' THEN 'if' WHEN lower(lob_name) = 'dom htl' THEN 'dh'
       WHEN lower(lob_name) = 'dom flt' THEN 'df' WHEN lower(lob_name) LIKE '%acme%' THEN 'acme'
       WHEN lower(lob_name) = 'rail' THEN 'rails' WHEN lower(lob_name) LIKE '%bus%' THEN 'bus'
       ELSE lower(lob_name) END AS lob, count(*) AS n_bookings,
       count(*) FILTER (WHERE upper(trim(status)) = 'CANCELLED') AS n_cancelled,
       count(*) FILTER (WHERE upper(trim(status)) = 'CANCELLED') / count(*) AS cancel_rate,
       -coalesce(sum(amount) FILTER (WHERE amount < 0), 0.0) AS refunds
FROM b GROUP BY 1, 2
