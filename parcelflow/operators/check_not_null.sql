-- uses: staged_sales
-- Staged rows without a sale price.
SELECT * FROM staged_sales WHERE sale_price IS NULL
