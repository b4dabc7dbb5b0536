-- Profile keys occurring in more than one row, with their distinct versions.
WITH r AS (SELECT uuid, profile_type, lob, date_part, count(*) AS n_rows FROM user_profiles GROUP BY 1, 2, 3, 4),
v AS (SELECT uuid, profile_type, lob, date_part, count(*) AS n_versions
      FROM (SELECT DISTINCT * FROM user_profiles) GROUP BY 1, 2, 3, 4)
SELECT r.uuid, r.profile_type, r.lob, r.date_part, r.n_rows, v.n_versions
FROM r JOIN v ON r.uuid = v.uuid AND r.profile_type = v.profile_type AND r.lob = v.lob AND r.date_part = v.date_part
WHERE r.n_rows > 1
