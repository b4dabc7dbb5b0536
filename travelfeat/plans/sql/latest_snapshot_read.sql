-- All distinct trend rows of the newest day in the table.
SELECT DISTINCT last_location, lob, date_part, sector_to_lob_probs
FROM sector_trends WHERE date_part = (SELECT max(date_part) FROM sector_trends)
