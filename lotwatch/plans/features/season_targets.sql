-- uses: target_summaries
SELECT * FROM target_summaries WHERE target_rainy_year <> 2021
