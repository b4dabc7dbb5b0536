-- Cities mapped to two or more distinct non-null countries.
SELECT "city___locus_city_code___NA___P1D___v1" AS city_code,
       list_sort(list_distinct(list("city___country_code___NA___P1D___v1"))) AS countries,
       count(*) AS n_rows
FROM city_countries GROUP BY 1
HAVING count(DISTINCT "city___country_code___NA___P1D___v1") >= 2
