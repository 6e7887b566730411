-- Postings and openings per year.
SELECT year, count(*) AS postings, CAST(sum(jobs) AS BIGINT) AS jobs
FROM posting_members
GROUP BY year
