-- Pay per city relative to the median midpoint of its country.
SELECT country, city, postings, salaried, avg_salary, country_median,
       avg_salary / nullif(country_median, 0) AS relative_pay
FROM (SELECT country, city, count(*) AS postings, count(avg_salary) AS salaried,
             CAST(sum(min_salary + max_salary) AS DOUBLE) / nullif(2 * count(avg_salary), 0) AS avg_salary
      FROM posting_members GROUP BY country, city)
JOIN (SELECT country, median(avg_salary) AS country_median FROM posting_members GROUP BY country) USING (country)
