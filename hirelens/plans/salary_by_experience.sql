-- Mean midpoint per minimum years of experience with the step from the next lower level.
WITH g AS (
    SELECT min_years, count(*) AS postings, count(avg_salary) AS salaried,
           CAST(sum(min_salary + max_salary) AS DOUBLE) / nullif(2 * count(avg_salary), 0) AS avg_salary
    FROM posting_members GROUP BY min_years
)
SELECT min_years, postings, salaried, avg_salary,
       CASE WHEN min_years IS NULL THEN NULL WHEN min_years < 2 THEN 'Entry' WHEN min_years < 4 THEN 'Junior'
            WHEN min_years < 6 THEN 'Mid' ELSE 'Senior' END AS experience_band,
       CASE WHEN min_years IS NOT NULL THEN avg_salary - (
           SELECT g2.avg_salary FROM g g2 WHERE g2.min_years < g.min_years ORDER BY g2.min_years DESC LIMIT 1)
       END AS step
FROM g
