-- uses: visit_summaries
SELECT * FROM visit_summaries WHERE target_rainy_year <> 2021
