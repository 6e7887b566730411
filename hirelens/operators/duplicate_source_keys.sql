-- Source postings delivered more than once: copies, distinct versions, first and last arrival.
SELECT source_job_id, count(*) AS copies,
       count(DISTINCT (ingested_at, posted_date, country, city, latitude, longitude, company_name, company_size,
                       industry, sector, website, ticker, job_title, role, experience_text, min_years, max_years,
                       experience_band, qualification_name, work_type_name, preference_name, portal_name,
                       min_salary, max_salary, job_count, skill_count, benefit_count, skills, benefits,
                       sha256(description))) AS versions,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM job_postings GROUP BY source_job_id HAVING count(*) > 1
