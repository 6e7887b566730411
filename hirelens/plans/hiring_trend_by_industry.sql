-- Yearly postings and openings per industry over every year of the span, with the change.
WITH span AS (SELECT min(year) AS lo, max(year) AS hi FROM posting_members),
     periods AS (SELECT unnest(range(lo, hi + 1)) AS idx FROM span),
     grp AS (SELECT DISTINCT industry FROM posting_members),
     cells AS (SELECT industry, year AS idx, count(*) AS postings, sum(jobs) AS jobs FROM posting_members GROUP BY ALL)
SELECT g.industry, CAST(p.idx AS INTEGER) AS year,
       coalesce(c.postings, 0) AS postings, CAST(coalesce(c.jobs, 0) AS BIGINT) AS jobs,
       CAST(coalesce(c.jobs, 0) - lag(coalesce(c.jobs, 0)) OVER (PARTITION BY g.industry ORDER BY p.idx) AS BIGINT) AS change
FROM grp g CROSS JOIN periods p
LEFT JOIN cells c ON c.industry IS NOT DISTINCT FROM g.industry AND c.idx = p.idx
