-- Daily rows, payment-depth rows, booked rows and conversion per raw lob.
SELECT date_part, lower(lob_name) AS lob, count(*) AS n_rows,
       count(*) FILTER (WHERE max_funnel_depth >= 4) AS n_payment,
       count(*) FILTER (WHERE total_bookings > 0) AS n_booked,
       count(*) FILTER (WHERE total_bookings > 0) / count(*) AS conversion
FROM (SELECT DISTINCT * FROM search_contexts) GROUP BY 1, 2
