-- uses: category_cells
SELECT column_name, target_rainy_year, count(*) AS n_rows, count(*) - count(value) AS n_missing,
       count(DISTINCT value) AS cardinality
FROM category_cells
GROUP BY 1, 2
