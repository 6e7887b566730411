-- Postings paid more than one and a half quartile ranges outside the quartiles of their country and role.
SELECT source_job_id, country, role, avg_salary AS midpoint,
       p25 - 1.5::DOUBLE * (p75 - p25) AS low, p75 + 1.5::DOUBLE * (p75 - p25) AS high, peers
FROM (SELECT source_job_id, country, role, avg_salary,
             quantile_disc(avg_salary, 0.25) OVER peer AS p25, quantile_disc(avg_salary, 0.75) OVER peer AS p75,
             count(*) OVER peer AS peers
      FROM posting_members WHERE avg_salary IS NOT NULL
      WINDOW peer AS (PARTITION BY country, role))
WHERE avg_salary < p25 - 1.5::DOUBLE * (p75 - p25) OR avg_salary > p75 + 1.5::DOUBLE * (p75 - p25)
