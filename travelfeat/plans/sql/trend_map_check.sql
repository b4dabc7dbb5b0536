-- Trend rows whose map is missing or not a probability distribution.
WITH r AS (SELECT DISTINCT * FROM sector_trends),
s AS (SELECT *, CASE WHEN sector_to_lob_probs IS NULL THEN NULL
                     ELSE coalesce(list_sum(list_transform(map_values(sector_to_lob_probs), lambda v: coalesce(v, 0.0))), 0.0) END AS prob_sum,
             len(list_filter(map_values(sector_to_lob_probs), lambda v: v IS NULL OR v < 0 OR v > 1)) AS n_bad
      FROM r),
i AS (SELECT last_location, lob, date_part,
             CASE WHEN sector_to_lob_probs IS NULL THEN 'null_map' WHEN n_bad > 0 THEN 'bad_value'
                  WHEN prob_sum > 1.001 OR prob_sum < 0.999 THEN 'bad_sum' END AS issue, prob_sum
      FROM s)
SELECT * FROM i WHERE issue IS NOT NULL
