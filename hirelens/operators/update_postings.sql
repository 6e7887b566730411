-- Current version of each posting: the latest valid row, rows that contradict another of the same arrival left out.
WITH undisputed AS (
    SELECT *, count(*) OVER (PARTITION BY source_job_id, ingested_at) AS at_once
    FROM checked_versions WHERE len(reasons) = 0
    QUALIFY at_once = 1
)
SELECT source_job_id,
       min(ingested_at) OVER (PARTITION BY source_job_id) AS first_ingested_at,
       ingested_at,
       count(*) OVER (PARTITION BY source_job_id) - 1 AS updates,
       posted_date, company_name, portal_name, min_value AS min_salary, max_value AS max_salary, job_count,
       list_sort(list_distinct(list_filter(coalesce(skills, []), lambda x: x IS NOT NULL))) AS skills,
       list_sort(list_distinct(list_filter(coalesce(benefits, []), lambda x: x IS NOT NULL))) AS benefits
FROM undisputed
QUALIFY row_number() OVER (PARTITION BY source_job_id ORDER BY ingested_at DESC) = 1
