-- Volume, pay, breadth and active period of every hiring company.
SELECT company_name, any_value(industry) AS industry, count(*) AS postings, CAST(sum(jobs) AS BIGINT) AS jobs,
       count(avg_salary) AS salaried,
       CAST(sum(min_salary + max_salary) AS DOUBLE) / nullif(2 * count(avg_salary), 0) AS avg_salary,
       count(DISTINCT role) AS distinct_roles,
       coalesce(len(list_distinct(flatten(list(skills)))), 0) AS distinct_skills,
       min(posted_date) AS first_posted, max(posted_date) AS last_posted
FROM posting_members GROUP BY company_name
