-- Keys that occur more than once.
-- inputs: checked_values
SELECT model, column_name, value, count(*) AS row_count
FROM checked_values WHERE 'U' IN checks AND value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
