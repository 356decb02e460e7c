-- uses: category_frequencies
SELECT column_name, sum(f.n_rows)::BIGINT AS n_rows,
       sum(if(value IS NULL, f.n_rows, 0))::BIGINT AS n_missing, sum(if(value IS NULL, rate, 0)) AS missing_rate,
       count(value) AS cardinality, count(value) FILTER (f.n_rows <= 5) AS rare_level_count,
       sum(if(value IS NOT NULL AND f.n_rows <= 5, f.n_rows, 0))::BIGINT AS rare_row_count,
       max(value) FILTER (position = 1) AS top_value, max(f.n_rows) AS top_count, max(rate) AS top_rate
FROM category_frequencies f
GROUP BY 1
