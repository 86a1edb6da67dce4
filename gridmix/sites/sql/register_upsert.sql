SELECT * EXCLUDE (case_notes)
FROM (SELECT * FROM site_register UNION ALL BY NAME SELECT * FROM register_changes)
QUALIFY row_number() OVER (PARTITION BY ref_id ORDER BY extract_date DESC NULLS LAST) = 1
