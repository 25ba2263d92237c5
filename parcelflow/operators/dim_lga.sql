-- uses: staged_sales
-- Council codes seen in staged sales with their supplied names.
SELECT c.lga_code, n.lga_name
FROM (SELECT DISTINCT lga_code FROM staged_sales WHERE lga_code IS NOT NULL) c
LEFT JOIN lga_names n ON c.lga_code = n.lga_code
