-- Monthly postings and openings per country over every month of the span, with the change.
WITH span AS (SELECT min(year * 12 + month - 1) AS lo, max(year * 12 + month - 1) AS hi FROM posting_members),
     months AS (SELECT unnest(range(lo, hi + 1)) AS idx FROM span),
     grp AS (SELECT DISTINCT country FROM posting_members),
     cells AS (SELECT country, year * 12 + month - 1 AS idx, count(*) AS postings, sum(jobs) AS jobs
               FROM posting_members GROUP BY ALL)
SELECT g.country, CAST(m.idx // 12 AS INTEGER) AS year, CAST(m.idx % 12 + 1 AS INTEGER) AS month,
       coalesce(c.postings, 0) AS postings, CAST(coalesce(c.jobs, 0) AS BIGINT) AS jobs,
       CAST(coalesce(c.jobs, 0) - lag(coalesce(c.jobs, 0)) OVER (PARTITION BY g.country ORDER BY m.idx) AS BIGINT) AS change
FROM grp g CROSS JOIN months m
LEFT JOIN cells c ON c.country IS NOT DISTINCT FROM g.country AND c.idx = m.idx
