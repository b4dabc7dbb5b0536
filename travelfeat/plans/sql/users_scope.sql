-- Profile rows of the run date for the flight lob.
WITH users AS (SELECT DISTINCT * FROM user_profiles WHERE date_part = DATE '2026-03-01' AND lob = 'df')
SELECT uuid, profile_type, lob, date_part, app_age, home_location FROM users
