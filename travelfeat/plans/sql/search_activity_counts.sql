-- Active days, contexts per day, hits and last visit per user over the scoped rows.
WITH scoped AS (
  SELECT DISTINCT * FROM search_contexts
  WHERE date_part >= DATE '2026-02-15' AND date_part < DATE '2026-03-01'
    AND lower(minimal_sc) LIKE '%::%' AND lower(profile_type) = 'personal')
SELECT uuid, profile_type, count(DISTINCT date_part) AS day_counts,
       count(DISTINCT (date_part, minimal_sc)) / count(DISTINCT date_part) AS avg_sc_counts,
       CAST(sum(hit_counts) AS BIGINT) AS hit_counts, max(min_visit_start_time) AS last_visit_time
FROM scoped GROUP BY uuid, profile_type
