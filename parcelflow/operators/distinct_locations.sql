-- uses: staged_sales
-- Distinct postcode, suburb and council of staged sales with postcode and suburb present.
SELECT DISTINCT postcode, suburb, lga_code
FROM staged_sales WHERE postcode IS NOT NULL AND suburb IS NOT NULL
