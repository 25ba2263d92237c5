-- uses: staged_sales
-- Exact median and mean price per year and council, with the council's name.
SELECT CAST(year(s.contract_date) AS INTEGER) AS year, s.lga_code, n.lga_name,
       CAST(count(*) AS BIGINT) AS sales, CAST(count(s.sale_price) AS BIGINT) AS priced,
       median(s.sale_price) AS median_price, avg(s.sale_price) AS mean_price
FROM staged_sales s
LEFT JOIN (SELECT lga_code, min(lga_name) AS lga_name FROM lga_names GROUP BY lga_code) n
       ON s.lga_code = n.lga_code
WHERE s.contract_date IS NOT NULL
GROUP BY ALL
