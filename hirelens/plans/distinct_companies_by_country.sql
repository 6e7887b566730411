-- Postings and distinct companies per country , counted exactly.
SELECT country, count(*) AS postings, count(DISTINCT company_name) AS companies
FROM posting_members GROUP BY country
