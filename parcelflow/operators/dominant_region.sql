-- Each postcode's main in-state region: in-state rows first, then the highest ratio.
SELECT postcode, gccsa_code_2021 AS gccsa_code, gccsa_name_2021 AS gccsa_name, ratio_from_to
FROM postcode_regions
WHERE gccsa_name_2021 IN ('Greater Sydney', 'Rest of NSW')
QUALIFY row_number() OVER (PARTITION BY postcode
                           ORDER BY ratio_from_to DESC NULLS LAST,
                                    gccsa_code_2021 ASC NULLS LAST) = 1
