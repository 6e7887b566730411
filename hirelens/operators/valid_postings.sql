-- One clean row per accepted source posting: a single distinct version that breaks no rule.
SELECT source_job_id, ingested_at, posted_date, country, city, latitude, longitude, company_name,
       company_size, industry, sector, website, ticker, job_title, role, experience_text, min_years,
       max_years, experience_band, qualification_name, work_type_name, preference_name, portal_name,
       min_value AS min_salary, max_value AS max_salary, job_count,
       list_sort(list_distinct(list_filter(coalesce(skills, []), lambda x: x IS NOT NULL))) AS skills,
       list_sort(list_distinct(list_filter(coalesce(benefits, []), lambda x: x IS NOT NULL))) AS benefits
FROM checked_versions
WHERE versions = 1 AND len(reasons) = 0
