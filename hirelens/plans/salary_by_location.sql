-- Mean midpoint per location member with the member's coordinates.
SELECT country, city, count(*) AS postings, count(avg_salary) AS salaried,
       CAST(sum(min_salary + max_salary) AS DOUBLE) / nullif(2 * count(avg_salary), 0) AS avg_salary,
       any_value(latitude) AS latitude, any_value(longitude) AS longitude
FROM posting_members
GROUP BY country, city
