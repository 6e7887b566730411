-- Distinct raw rows of job_postings (description compared by digest) with their
-- conformed salaries, rejection reasons and number of sibling versions.
SELECT *,
       count(*) OVER (PARTITION BY source_job_id) AS versions
FROM (
    SELECT *,
           list_filter([
               CASE WHEN source_job_id IS NULL THEN 'null:source_job_id' END,
               CASE WHEN posted_date IS NULL THEN 'null:posted_date' END,
               CASE WHEN country IS NULL THEN 'null:country' END,
               CASE WHEN city IS NULL THEN 'null:city' END,
               CASE WHEN company_name IS NULL THEN 'null:company_name' END,
               CASE WHEN job_title IS NULL THEN 'null:job_title' END,
               CASE WHEN experience_text IS NULL THEN 'null:experience_text' END,
               CASE WHEN qualification_name IS NULL THEN 'null:qualification_name' END,
               CASE WHEN work_type_name IS NULL THEN 'null:work_type_name' END,
               CASE WHEN preference_name IS NULL THEN 'null:preference_name' END,
               CASE WHEN portal_name IS NULL THEN 'null:portal_name' END,
               CASE WHEN min_salary IS NOT NULL AND min_value IS NULL THEN 'salary:min_salary' END,
               CASE WHEN max_salary IS NOT NULL AND max_value IS NULL THEN 'salary:max_salary' END,
               CASE WHEN year(posted_date) < 2000 THEN 'rule:year' END,
               CASE WHEN NOT (latitude BETWEEN -90 AND 90) THEN 'rule:latitude' END,
               CASE WHEN NOT (longitude BETWEEN -180 AND 180) THEN 'rule:longitude' END,
               CASE WHEN min_years < 0 THEN 'rule:min_years' END,
               CASE WHEN max_years < min_years THEN 'rule:max_years' END,
               CASE WHEN min_value < 0 THEN 'rule:min_salary' END,
               CASE WHEN max_value < min_value THEN 'rule:max_salary' END,
               CASE WHEN job_count < 1 THEN 'rule:job_count' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM (
        SELECT *,
               CASE WHEN regexp_full_match(regexp_replace(min_salary, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
                    THEN try_cast(regexp_replace(min_salary, '^\s+|\s+$', '', 'g') AS DECIMAL(12, 2)) END AS min_value,
               CASE WHEN regexp_full_match(regexp_replace(max_salary, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
                    THEN try_cast(regexp_replace(max_salary, '^\s+|\s+$', '', 'g') AS DECIMAL(12, 2)) END AS max_value
        FROM (SELECT DISTINCT * EXCLUDE (description), sha256(description) AS description_digest FROM job_postings)
    )
)
