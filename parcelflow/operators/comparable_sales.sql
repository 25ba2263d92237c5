-- uses: staged_sales
WITH sales AS (
  SELECT row_number() OVER () AS n, unique_row_id, suburb, property_type, contract_date, sale_price
  FROM staged_sales
  WHERE suburb IS NOT NULL AND contract_date IS NOT NULL AND sale_price IS NOT NULL
)
SELECT s.unique_row_id, s.suburb, s.property_type, s.contract_date, s.sale_price,
       CAST(row_number() OVER (PARTITION BY s.n ORDER BY c.contract_date DESC, c.unique_row_id, c.sale_price)
            AS INTEGER) AS comparable_rank,
       c.unique_row_id AS comparable_row_id, c.contract_date AS comparable_date, c.sale_price AS comparable_price
FROM sales s JOIN sales c ON s.suburb = c.suburb AND s.property_type = c.property_type
  AND c.contract_date BETWEEN s.contract_date - 365 AND s.contract_date - 1
QUALIFY comparable_rank <= 5
