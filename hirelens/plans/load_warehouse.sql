-- Rows of each of the fourteen warehouse tables loaded from the valid postings.
SELECT 'dim_time' AS table_name, count(DISTINCT posted_date) AS rows FROM valid_postings
UNION ALL SELECT 'dim_location', count(*) FROM (SELECT DISTINCT country, city FROM valid_postings)
UNION ALL SELECT 'dim_company', count(DISTINCT company_name) FROM valid_postings
UNION ALL SELECT 'dim_job', count(*) FROM (SELECT DISTINCT job_title, role FROM valid_postings)
UNION ALL SELECT 'dim_experience', count(DISTINCT experience_text) FROM valid_postings
UNION ALL SELECT 'dim_qualification', count(DISTINCT qualification_name) FROM valid_postings
UNION ALL SELECT 'dim_work_type', count(DISTINCT work_type_name) FROM valid_postings
UNION ALL SELECT 'dim_preference', count(DISTINCT preference_name) FROM valid_postings
UNION ALL SELECT 'dim_portal', count(DISTINCT portal_name) FROM valid_postings
UNION ALL SELECT 'dim_skill', count(DISTINCT s) FROM (SELECT unnest(skills) AS s FROM valid_postings)
UNION ALL SELECT 'dim_benefit', count(DISTINCT b) FROM (SELECT unnest(benefits) AS b FROM valid_postings)
UNION ALL SELECT 'fact_job_posting', count(*) FROM valid_postings
UNION ALL SELECT 'bridge_job_skill', coalesce(sum(len(skills)), 0) FROM valid_postings
UNION ALL SELECT 'bridge_job_benefit', coalesce(sum(len(benefits)), 0) FROM valid_postings
