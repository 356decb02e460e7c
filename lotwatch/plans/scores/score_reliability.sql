-- uses: usable_scores
SELECT model_name, zafra, if(p = 1, 10, floor(p * 10) + 1)::INT AS band,
       count(*) AS n_rows, mean(p) AS mean_probability, mean(y) AS positive_rate
FROM usable_scores
GROUP BY 1, 2, 3
