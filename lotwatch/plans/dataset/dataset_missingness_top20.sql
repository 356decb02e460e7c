-- uses: labelled_dataset
WITH marks AS (
    SELECT COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan')
    FROM labelled_dataset
), counts AS (
    SELECT column_name, count(*) FILTER (missing) AS n_missing, mean(missing::INT) AS missing_rate
    FROM marks UNPIVOT (missing FOR column_name IN (COLUMNS(*)))
    GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY n_missing DESC, column_name))::INT AS position, * FROM counts QUALIFY position <= 20
