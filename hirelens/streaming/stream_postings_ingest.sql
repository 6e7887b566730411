-- Per posting, the earliest valid arrival (row rules only), dropped when two different rows share it.
WITH c AS (SELECT * FROM checked_versions WHERE len(reasons) = 0),
     firsts AS (SELECT source_job_id, min(ingested_at) AS t FROM c GROUP BY source_job_id),
     at_first AS (SELECT c.* FROM c JOIN firsts f ON c.source_job_id = f.source_job_id AND c.ingested_at = f.t),
     uniq AS (SELECT source_job_id FROM at_first GROUP BY source_job_id HAVING count(*) = 1)
SELECT source_job_id, ingested_at, posted_date, company_name, portal_name, min_value AS min_salary,
       max_value AS max_salary, job_count,
       list_sort(list_distinct(list_filter(coalesce(skills, []), lambda x: x IS NOT NULL))) AS skills
FROM at_first WHERE source_job_id IN (SELECT source_job_id FROM uniq)
