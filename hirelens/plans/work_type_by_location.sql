-- Openings per location and work type with their share of the location's openings.
SELECT country, city, work_type_name, CAST(sum(jobs) AS BIGINT) AS jobs,
       sum(jobs) / sum(sum(jobs)) OVER (PARTITION BY country, city) AS share
FROM posting_members GROUP BY country, city, work_type_name
