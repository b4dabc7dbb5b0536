-- Entropy (nats) of each user's searched lobs and the most searched one (smallest on ties).
WITH scoped AS (
  SELECT DISTINCT * FROM search_contexts
  WHERE date_part >= DATE '2026-02-15' AND date_part < DATE '2026-03-01'
    AND lower(minimal_sc) LIKE '%::%' AND lower(profile_type) = 'personal'),
counts AS (SELECT uuid, profile_type, lower(lob_name) AS v, count(*) AS c FROM scoped WHERE lob_name IS NOT NULL GROUP BY ALL),
stats AS (
  SELECT uuid, profile_type, -sum((c / tot) * ln(c / tot)) AS entropy_lobs,
         first(v ORDER BY c DESC, v ASC) AS most_common_lob
  FROM (SELECT *, CAST(sum(c) OVER (PARTITION BY uuid, profile_type) AS DOUBLE) AS tot FROM counts)
  GROUP BY ALL)
SELECT u.uuid, u.profile_type, stats.entropy_lobs, stats.most_common_lob
FROM (SELECT DISTINCT uuid, profile_type FROM scoped) u LEFT JOIN stats USING (uuid, profile_type)
