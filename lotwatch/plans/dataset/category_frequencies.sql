-- uses: category_cells
SELECT column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value NULLS LAST))::INT AS position,
       value, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS rate
FROM category_cells
GROUP BY column_name, value
