-- uses: staged_sales
-- Staged sales with a conflict flag or a classification mismatch.
SELECT * FROM (
    SELECT unique_row_id, property_id, unit_number, street_number, property_category,
           property_type, property_type_flag,
           coalesce(unit_number IS NOT NULL AND property_type <> 'UNIT/APARTMENT', false)
               AS section_mismatch,
           coalesce(regexp_matches(street_number, '[0-9]+[ \t\n\f\r]?[A-Z]')
                    AND property_type <> 'Townhouse', false) AS townhouse_mismatch,
           coalesce(property_category = 'V' AND property_type <> 'Vacant Land', false)
               AS vacantland_mismatch
    FROM staged_sales)
WHERE property_type_flag IS NOT NULL OR section_mismatch OR townhouse_mismatch
   OR vacantland_mismatch
