-- Gini-Simpson index of each industry's openings over non-null roles.
SELECT industry, count(role) AS distinct_roles,
       1 - CAST(sum(CASE WHEN role IS NOT NULL THEN n * n END) AS DOUBLE)
             / (sum(CASE WHEN role IS NOT NULL THEN n END) * sum(CASE WHEN role IS NOT NULL THEN n END)) AS diversity
FROM (SELECT industry, role, sum(jobs) AS n FROM posting_members GROUP BY industry, role)
GROUP BY industry
