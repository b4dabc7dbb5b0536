WITH versions AS (SELECT DISTINCT * FROM user_profiles),
conflicted AS (
    SELECT DISTINCT uuid, profile_type, lob FROM versions
    GROUP BY uuid, profile_type, lob, date_part HAVING count(*) > 1),
clean AS (SELECT * FROM versions ANTI JOIN conflicted USING (uuid, profile_type, lob)),
days AS (
    SELECT date_part, lag(date_part) OVER (ORDER BY date_part) AS day_before
    FROM (SELECT DISTINCT date_part FROM user_profiles)),
compared AS (
    SELECT n.uuid, n.profile_type, n.lob, n.date_part, list_filter([
        CASE WHEN n.flavour_device IS DISTINCT FROM o.flavour_device THEN 'flavour_device' END,
        CASE WHEN n.home_location IS DISTINCT FROM o.home_location THEN 'home_location' END,
        CASE WHEN n.loyalty_tier IS DISTINCT FROM o.loyalty_tier THEN 'loyalty_tier' END], lambda x: x IS NOT NULL) AS changed
    FROM clean n JOIN days d ON n.date_part = d.date_part
    JOIN clean o ON o.date_part = d.day_before AND o.uuid = n.uuid AND o.profile_type = n.profile_type AND o.lob = n.lob)
SELECT * FROM compared WHERE len(changed) > 0
