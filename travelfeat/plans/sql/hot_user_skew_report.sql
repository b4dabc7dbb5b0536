-- The twenty accounts with most search rows, their feed share and active days.
WITH u AS (SELECT uuid, count(*) AS n_rows, count(DISTINCT date_part) AS n_days FROM search_contexts GROUP BY 1),
k AS (SELECT *, row_number() OVER (ORDER BY n_rows DESC, uuid ASC) AS rank FROM u)
SELECT CAST(rank AS INTEGER) AS rank, uuid, n_rows, n_rows / (SELECT CAST(count(*) AS DOUBLE) FROM search_contexts) AS share, n_days
FROM k WHERE rank <= 20
