-- One row per month of the span: postings, openings, companies, pay and remote share.
WITH span AS (SELECT min(year * 12 + month - 1) AS lo, max(year * 12 + month - 1) AS hi FROM posting_members),
     months AS (SELECT unnest(range(lo, hi + 1)) AS idx FROM span),
     cells AS (SELECT year * 12 + month - 1 AS idx, count(*) AS postings, sum(jobs) AS jobs,
                      count(DISTINCT company_name) AS companies, count(avg_salary) AS salaried,
                      CAST(sum(min_salary + max_salary) AS DOUBLE) / nullif(2 * count(avg_salary), 0) AS avg_salary,
                      sum(CASE WHEN work_type_name = 'Remote' THEN jobs ELSE 0 END) AS remote_jobs
               FROM posting_members GROUP BY ALL)
SELECT CAST(m.idx // 12 AS INTEGER) AS year, CAST(m.idx % 12 + 1 AS INTEGER) AS month,
       coalesce(c.postings, 0) AS postings, CAST(coalesce(c.jobs, 0) AS BIGINT) AS jobs,
       coalesce(c.companies, 0) AS companies, coalesce(c.salaried, 0) AS salaried, c.avg_salary,
       CAST(c.remote_jobs AS DOUBLE) / nullif(c.jobs, 0) AS remote_share
FROM months m LEFT JOIN cells c ON c.idx = m.idx
