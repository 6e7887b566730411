-- Monthly mean salary midpoint over every month of the span, with the change.
WITH span AS (SELECT min(year * 12 + month - 1) AS lo, max(year * 12 + month - 1) AS hi FROM posting_members),
     months AS (SELECT unnest(range(lo, hi + 1)) AS idx FROM span),
     cells AS (SELECT year * 12 + month - 1 AS idx, count(*) AS postings, count(avg_salary) AS salaried,
                      CAST(sum(min_salary + max_salary) AS DOUBLE) / nullif(2 * count(avg_salary), 0) AS avg_salary
               FROM posting_members GROUP BY ALL)
SELECT CAST(m.idx // 12 AS INTEGER) AS year, CAST(m.idx % 12 + 1 AS INTEGER) AS month,
       coalesce(c.postings, 0) AS postings, coalesce(c.salaried, 0) AS salaried, c.avg_salary,
       c.avg_salary - lag(c.avg_salary) OVER (ORDER BY m.idx) AS change
FROM months m LEFT JOIN cells c ON c.idx = m.idx
