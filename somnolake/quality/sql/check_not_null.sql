-- Rows that lack a required value.
-- inputs: checked_values
SELECT model, column_name, record_id FROM checked_values WHERE 'N' IN checks AND value IS NULL
