-- Quarterly postings and openings per sector over every quarter of the span, with the change.
WITH span AS (SELECT min(year * 4 + quarter - 1) AS lo, max(year * 4 + quarter - 1) AS hi FROM posting_members),
     periods AS (SELECT unnest(range(lo, hi + 1)) AS idx FROM span),
     grp AS (SELECT DISTINCT sector FROM posting_members),
     cells AS (SELECT sector, year * 4 + quarter - 1 AS idx, count(*) AS postings, sum(jobs) AS jobs
               FROM posting_members GROUP BY ALL)
SELECT g.sector, CAST(p.idx // 4 AS INTEGER) AS year, CAST(p.idx % 4 + 1 AS INTEGER) AS quarter,
       coalesce(c.postings, 0) AS postings, CAST(coalesce(c.jobs, 0) AS BIGINT) AS jobs,
       CAST(coalesce(c.jobs, 0) - lag(coalesce(c.jobs, 0)) OVER (PARTITION BY g.sector ORDER BY p.idx) AS BIGINT) AS change
FROM grp g CROSS JOIN periods p
LEFT JOIN cells c ON c.sector IS NOT DISTINCT FROM g.sector AND c.idx = p.idx
