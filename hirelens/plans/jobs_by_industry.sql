-- Postings and openings per industry.
SELECT industry, count(*) AS postings, CAST(sum(jobs) AS BIGINT) AS jobs
FROM posting_members
GROUP BY industry
