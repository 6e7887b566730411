-- Rows per table: facts and links of live postings, members that any kept posting names.
WITH c AS (SELECT * FROM checked_versions WHERE len(reasons) = 0),
     firsts AS (SELECT source_job_id, min(ingested_at) AS t FROM c GROUP BY source_job_id),
     at_first AS (SELECT c.* FROM c JOIN firsts f ON c.source_job_id = f.source_job_id AND c.ingested_at = f.t),
     uniq AS (SELECT source_job_id FROM at_first GROUP BY source_job_id HAVING count(*) = 1),
     kept AS (SELECT *, NOT EXISTS (SELECT 1 FROM posting_withdrawals w WHERE w.source_job_id = a.source_job_id
                                    AND w.withdrawn_at >= a.ingested_at) AS live
              FROM at_first a WHERE source_job_id IN (SELECT source_job_id FROM uniq)),
     skill AS (SELECT DISTINCT source_job_id, live, name FROM (SELECT source_job_id, live, unnest(skills) AS name FROM kept)
               WHERE name IS NOT NULL),
     benefit AS (SELECT DISTINCT source_job_id, live, name
                 FROM (SELECT source_job_id, live, unnest(benefits) AS name FROM kept) WHERE name IS NOT NULL)
SELECT 'dim_time' AS table_name, count(DISTINCT posted_date) AS rows FROM kept
UNION ALL SELECT 'dim_location', count(*) FROM (SELECT DISTINCT country, city FROM kept)
UNION ALL SELECT 'dim_company', count(DISTINCT company_name) FROM kept
UNION ALL SELECT 'dim_job', count(*) FROM (SELECT DISTINCT job_title, role FROM kept)
UNION ALL SELECT 'dim_experience', count(DISTINCT experience_text) FROM kept
UNION ALL SELECT 'dim_qualification', count(DISTINCT qualification_name) FROM kept
UNION ALL SELECT 'dim_work_type', count(DISTINCT work_type_name) FROM kept
UNION ALL SELECT 'dim_preference', count(DISTINCT preference_name) FROM kept
UNION ALL SELECT 'dim_portal', count(DISTINCT portal_name) FROM kept
UNION ALL SELECT 'dim_skill', count(DISTINCT name) FROM skill
UNION ALL SELECT 'dim_benefit', count(DISTINCT name) FROM benefit
UNION ALL SELECT 'fact_job_posting', count(*) FROM kept WHERE live
UNION ALL SELECT 'bridge_job_skill', count(*) FROM skill WHERE live
UNION ALL SELECT 'bridge_job_benefit', count(*) FROM benefit WHERE live
