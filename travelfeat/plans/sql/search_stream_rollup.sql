-- Daily rows, users, hits and bookings per raw lob over distinct rows.
SELECT date_part, lower(lob_name) AS lob, count(*) AS n_rows, count(DISTINCT uuid) AS n_users,
       CAST(sum(hit_counts) AS BIGINT) AS hits, CAST(sum(total_bookings) AS BIGINT) AS bookings
FROM (SELECT DISTINCT * FROM search_contexts) GROUP BY 1, 2
