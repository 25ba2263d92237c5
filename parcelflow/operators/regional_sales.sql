-- uses: staged_sales, dominant_region
-- Dated staged sales with year, quarter, month and region.
SELECT s.*, CAST(year(s.contract_date) AS INTEGER) AS year,
       CAST(quarter(s.contract_date) AS INTEGER) AS quarter,
       CAST(month(s.contract_date) AS INTEGER) AS month, r.gccsa_name
FROM staged_sales s LEFT JOIN dominant_region r ON s.postcode = r.postcode
WHERE s.contract_date IS NOT NULL
