-- Growth factors by age, each from the months old enough to have reached that age.
WITH sales AS (
  SELECT date_trunc('month', contract_date) AS m, date_trunc('month', min(processed_datetime)) AS arrived
  FROM sale_history WHERE contract_date IS NOT NULL
  GROUP BY property_id, section_no, street_no, locality, contract_date, settlement_date
), aged AS (
  SELECT m, date_diff('month', m, arrived) AS age, date_diff('month', m, max(arrived) OVER ()) AS reach
  FROM sales WHERE arrived >= m
), factors AS (
  SELECT d, CASE WHEN count(*) FILTER (age <= d - 1) = 0 THEN 1.0
                 ELSE count(*) FILTER (age <= d) / count(*) FILTER (age <= d - 1) END AS f
  FROM aged, (SELECT unnest(range(1, (SELECT max(age) FROM aged) + 1)) AS d)
  WHERE reach >= d GROUP BY d
), months AS (
  SELECT m, reach, count(*) AS reported FROM aged GROUP BY m, reach
), projected AS (
  SELECT m, reported, reported * coalesce(product(f), 1.0) AS expected
  FROM months LEFT JOIN factors ON d > reach GROUP BY m, reported
)
SELECT CAST(m AS DATE) AS contract_month, reported, expected, reported / expected * 100 AS completeness_pct
FROM projected
