-- The data dictionary rows as stored.
SELECT field_name, meaning, value_kind FROM variable_notes
