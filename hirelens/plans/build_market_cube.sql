-- Figures for each of the 36 combinations of a time, a place and an industry level.
SELECT CASE WHEN grouping(month) = 0 THEN 'month' WHEN grouping(quarter) = 0 THEN 'quarter'
            WHEN grouping(year) = 0 THEN 'year' ELSE 'all' END AS time_level,
       CASE WHEN grouping(city) = 0 THEN 'city' WHEN grouping(country) = 0 THEN 'country' ELSE 'all' END AS place_level,
       CASE WHEN grouping(industry) = 0 THEN 'industry' WHEN grouping(sector) = 0 THEN 'sector'
            ELSE 'all' END AS industry_level,
       year, quarter, month, country, city, sector, industry,
       count(*) AS postings, CAST(sum(jobs) AS BIGINT) AS jobs, count(DISTINCT company_name) AS companies,
       count(avg_salary) AS salaried,
       CAST(sum(min_salary + max_salary) AS DOUBLE) / nullif(2 * count(avg_salary), 0) AS avg_salary
FROM posting_members
GROUP BY ROLLUP (year, quarter, month), ROLLUP (country, city), ROLLUP (sector, industry)
HAVING count(*) > 0
