-- Postings, salaried postings and mean salary midpoint per company_size.
SELECT company_size, count(*) AS postings, count(avg_salary) AS salaried,
       CAST(sum(min_salary + max_salary) AS DOUBLE) / nullif(2 * count(avg_salary), 0) AS avg_salary
FROM posting_members
GROUP BY company_size
