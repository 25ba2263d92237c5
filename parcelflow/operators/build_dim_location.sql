-- uses: staged_sales, distinct_locations, location_surrogate_key, dominant_region
-- Location dimension with the dominant in-state region of each postcode.
SELECT l.location_id, l.postcode, l.suburb, l.lga_code, r.gccsa_code, r.gccsa_name
FROM location_surrogate_key l LEFT JOIN dominant_region r ON l.postcode = r.postcode
