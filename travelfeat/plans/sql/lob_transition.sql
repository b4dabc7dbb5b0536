-- P(user also searches b | searches a) from per-user lob co-occurrence.
WITH ul AS (SELECT DISTINCT uuid, profile_type, lower(lob_name) AS lob FROM search_contexts WHERE lob_name IS NOT NULL),
p AS (
  SELECT a.lob, b.lob AS next_lob, count(*) AS users
  FROM ul a JOIN ul b ON a.uuid = b.uuid AND a.profile_type = b.profile_type AND a.lob <> b.lob
  GROUP BY 1, 2)
SELECT lob, next_lob, users, users / CAST(sum(users) OVER (PARTITION BY lob) AS DOUBLE) AS prob FROM p
