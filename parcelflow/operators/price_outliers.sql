-- uses: staged_sales
-- Sales priced below a tenth or above ten times their group's median.
WITH s AS (
    SELECT *, CAST(year(contract_date) AS INTEGER) AS year FROM staged_sales
    WHERE suburb IS NOT NULL AND contract_date IS NOT NULL AND sale_price IS NOT NULL
), g AS (
    SELECT suburb, year, property_type, median(sale_price) AS group_median
    FROM s GROUP BY ALL HAVING count(*) >= 5
)
SELECT s.unique_row_id, s.property_id, s.suburb, s.year, s.property_type, s.sale_price,
       g.group_median, CASE WHEN g.group_median <> 0 THEN s.sale_price / g.group_median END AS ratio
FROM s JOIN g USING (suburb, year, property_type)
WHERE s.sale_price < g.group_median / 10 OR s.sale_price > g.group_median * 10
