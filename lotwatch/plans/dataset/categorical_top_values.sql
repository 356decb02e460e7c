-- uses: category_frequencies
SELECT * FROM category_frequencies WHERE position <= 25
