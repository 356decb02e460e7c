-- uses: category_frequencies
SELECT column_name, value, n_rows FROM category_frequencies WHERE value IS NOT NULL AND n_rows <= 5
