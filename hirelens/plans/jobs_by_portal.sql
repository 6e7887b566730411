-- Postings and openings per portal_name.
SELECT portal_name, count(*) AS postings, CAST(sum(jobs) AS BIGINT) AS jobs
FROM posting_members
GROUP BY portal_name
