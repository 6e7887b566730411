-- Postings listing each skill in every month of the span, zero when none.
WITH span AS (SELECT min(year * 12 + month - 1) AS lo, max(year * 12 + month - 1) AS hi FROM posting_members),
     months AS (SELECT unnest(range(lo, hi + 1)) AS idx FROM span),
     sk AS (SELECT DISTINCT unnest(skills) AS skill_name FROM posting_members),
     cells AS (SELECT skill_name, idx, count(*) AS postings
               FROM (SELECT unnest(skills) AS skill_name, year * 12 + month - 1 AS idx FROM posting_members)
               GROUP BY ALL)
SELECT s.skill_name, CAST(m.idx // 12 AS INTEGER) AS year, CAST(m.idx % 12 + 1 AS INTEGER) AS month,
       coalesce(c.postings, 0) AS postings
FROM sk s CROSS JOIN months m LEFT JOIN cells c ON c.skill_name = s.skill_name AND c.idx = m.idx
