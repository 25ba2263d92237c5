-- uses: staged_sales
-- Latest attributes per non-blank property identifier.
SELECT property_id, building_name, unit_number, street_number, street_name, suburb, postcode,
       zoning, property_category, property_description, area_type, land_area_sqm, property_type
FROM staged_sales
WHERE property_id IS NOT NULL AND property_id <> ''
QUALIFY row_number() OVER (PARTITION BY property_id
                           ORDER BY processed_datetime DESC NULLS LAST,
                                    contract_date DESC NULLS LAST,
                                    unit_number DESC NULLS LAST, unique_row_id DESC,
                                    -- remaining ties: greater attribute values first
                                    building_name DESC NULLS LAST, street_number DESC NULLS LAST,
                                    street_name DESC NULLS LAST, suburb DESC NULLS LAST,
                                    postcode DESC NULLS LAST, zoning DESC NULLS LAST,
                                    property_category DESC NULLS LAST,
                                    property_description DESC NULLS LAST,
                                    area_type DESC NULLS LAST, land_area_sqm DESC NULLS LAST,
                                    property_type DESC NULLS LAST) = 1
