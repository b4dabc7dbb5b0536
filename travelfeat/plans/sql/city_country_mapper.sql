-- Distinct (city, country) pairs renamed for joining on home location.
SELECT DISTINCT "city___locus_city_code___NA___P1D___v1" AS home_location,
       "city___country_code___NA___P1D___v1" AS country_code
FROM city_countries
