-- Mean midpoint of the postings listing each benefit and its premium over those without it.
WITH b AS (SELECT DISTINCT unnest(benefits) AS benefit_name FROM posting_members)
SELECT b.benefit_name,
       count(*) FILTER (WHERE list_contains(p.benefits, b.benefit_name)) AS postings,
       count(p.avg_salary) FILTER (WHERE list_contains(p.benefits, b.benefit_name)) AS salaried,
       avg(p.avg_salary) FILTER (WHERE list_contains(p.benefits, b.benefit_name)) AS avg_salary,
       avg(p.avg_salary) FILTER (WHERE list_contains(p.benefits, b.benefit_name))
         - avg(p.avg_salary) FILTER (WHERE NOT list_contains(p.benefits, b.benefit_name)) AS premium
FROM b, posting_members p
GROUP BY b.benefit_name
