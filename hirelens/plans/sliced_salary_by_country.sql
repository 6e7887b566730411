-- Pay by country over the postings dated 2021-01-01 to 2023-12-31.
SELECT country, count(*) AS postings, count(avg_salary) AS salaried,
       CAST(sum(min_salary + max_salary) AS DOUBLE) / nullif(2 * count(avg_salary), 0) AS avg_salary
FROM posting_members
WHERE posted_date BETWEEN DATE '2021-01-01' AND DATE '2023-12-31'
GROUP BY country
