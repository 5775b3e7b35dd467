-- Codes that are not on their column's list.
-- inputs: checked_values
SELECT model, column_name, value, count(*) AS row_count
FROM checked_values
WHERE 'A' IN checks AND NOT list_contains(
    CASE WHEN column_name = 'gender' THEN ['M', 'F', 'OTHER']
         WHEN column_name = 'study_type' THEN ['polysomnography', 'home_sleep_test']
         WHEN column_name = 'billing_status' THEN ['pending', 'approved', 'denied', 'paid']
         WHEN model = 'fct_sleep_studies' THEN ['normal', 'mild', 'moderate', 'severe', 'unknown']
         WHEN model = 'stg_sleep_studies' THEN ['pending', 'completed', 'failed']
         ELSE ['scheduled', 'completed', 'cancelled', 'no_show'] END, value)
GROUP BY ALL
