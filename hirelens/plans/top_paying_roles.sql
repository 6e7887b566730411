-- The ten roles with the highest mean salary midpoint.
SELECT * FROM (
    SELECT role, count(*) AS postings, count(avg_salary) AS salaried,
           CAST(sum(min_salary + max_salary) AS DOUBLE) / nullif(2 * count(avg_salary), 0) AS avg_salary,
           CAST(row_number() OVER (ORDER BY CAST(sum(min_salary + max_salary) AS DOUBLE) / nullif(2 * count(avg_salary), 0) DESC NULLS LAST,
                                   role ASC NULLS LAST) AS INTEGER) AS rank
    FROM posting_members GROUP BY role
) WHERE rank <= 10
