-- How many lots of each farm had a known outcome in a year, and how many were infested.
-- A lot key is the farm's code, a hyphen and the lot's number.
SELECT substring_index(lot_key, '-', 1) AS farm,
       target_rainy_year AS outcome_year,
       count(clean_target) AS known_lots,
       count_if(clean_target = 1) AS infested_lots
FROM lot_year_targets
GROUP BY ALL
