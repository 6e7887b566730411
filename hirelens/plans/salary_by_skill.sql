-- Mean midpoint of the postings listing each skill.
SELECT skill AS skill_name, count(*) AS postings, count(avg_salary) AS salaried,
       CAST(sum(min_salary + max_salary) AS DOUBLE) / nullif(2 * count(avg_salary), 0) AS avg_salary
FROM (SELECT unnest(skills) AS skill, * FROM posting_members)
GROUP BY skill
