-- Postings and openings per country.
SELECT country, count(*) AS postings, CAST(sum(jobs) AS BIGINT) AS jobs
FROM posting_members
GROUP BY country
