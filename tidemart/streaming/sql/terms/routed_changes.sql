-- Change events that carry a row, once for each list that names their table.
SELECT * FROM change_events JOIN table_routes USING (table_name) WHERE op IS NOT NULL AND has_data
