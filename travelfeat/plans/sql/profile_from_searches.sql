-- Searched lobs and search recency rebuilt from six months of the feed.
SELECT uuid, profile_type,
       coalesce(list_sort(list_distinct(list(lower(lob_name)) FILTER (WHERE lob_name IS NOT NULL))), []) AS last_searched_lobs,
       CAST(date_diff('day', max(date_part), DATE '2026-03-01') AS INTEGER) AS last_searched_recency
FROM search_contexts WHERE date_part >= DATE '2025-09-01' AND date_part < DATE '2026-03-01'
GROUP BY 1, 2
