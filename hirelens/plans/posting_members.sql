-- Valid postings with the attributes of their dimension members: a location's
-- coordinates, a company's attributes and an experience text's bounds and band all
-- come from the member's valid posting with the lowest source_job_id.
SELECT v.source_job_id, v.posted_date,
       CAST(year(v.posted_date) AS INTEGER) AS year,
       CAST(quarter(v.posted_date) AS INTEGER) AS quarter,
       CAST(month(v.posted_date) AS INTEGER) AS month,
       v.country, v.city, l.m.latitude AS latitude, l.m.longitude AS longitude,
       v.company_name, c.m.company_size AS company_size, c.m.industry AS industry, c.m.sector AS sector,
       v.job_title, v.role, v.experience_text,
       coalesce(e.m.min_years, e.lo) AS min_years,
       coalesce(e.m.max_years, e.hi) AS max_years,
       coalesce(e.m.experience_band,
                CASE WHEN coalesce(e.m.min_years, e.lo) IS NULL THEN NULL
                     WHEN coalesce(e.m.min_years, e.lo) < 2 THEN 'Entry'
                     WHEN coalesce(e.m.min_years, e.lo) < 4 THEN 'Junior'
                     WHEN coalesce(e.m.min_years, e.lo) < 6 THEN 'Mid'
                     ELSE 'Senior' END) AS experience_band,
       v.qualification_name, v.work_type_name, v.preference_name, v.portal_name,
       v.min_salary, v.max_salary,
       CAST(v.min_salary + v.max_salary AS DOUBLE) / 2 AS avg_salary,
       CAST(coalesce(v.job_count, 1) AS BIGINT) AS jobs,
       v.job_count, v.skills, v.benefits
FROM valid_postings v
JOIN (SELECT country, city, arg_min({'latitude': latitude, 'longitude': longitude}, source_job_id) AS m
      FROM valid_postings GROUP BY country, city) l
  ON v.country = l.country AND v.city = l.city
JOIN (SELECT company_name,
             arg_min({'company_size': company_size, 'industry': industry, 'sector': sector}, source_job_id) AS m
      FROM valid_postings GROUP BY company_name) c
  ON v.company_name = c.company_name
JOIN (SELECT experience_text, m,
             coalesce(
                 CASE WHEN regexp_matches(t, '^([0-9]+) to ([0-9]+)') THEN try_cast(regexp_extract(t, '^([0-9]+) to ([0-9]+)', 1) AS INTEGER) END,
                 CASE WHEN regexp_matches(t, '^([0-9]+)-([0-9]+)') THEN try_cast(regexp_extract(t, '^([0-9]+)-([0-9]+)', 1) AS INTEGER) END,
                 CASE WHEN regexp_matches(t, '^([0-9]+)\+') THEN try_cast(regexp_extract(t, '^([0-9]+)\+', 1) AS INTEGER) END) AS lo,
             coalesce(
                 CASE WHEN regexp_matches(t, '^([0-9]+) to ([0-9]+)') THEN try_cast(regexp_extract(t, '^([0-9]+) to ([0-9]+)', 2) AS INTEGER) END,
                 CASE WHEN regexp_matches(t, '^([0-9]+)-([0-9]+)') THEN try_cast(regexp_extract(t, '^([0-9]+)-([0-9]+)', 2) AS INTEGER) END) AS hi
      FROM (SELECT experience_text,
                   lower(regexp_replace(experience_text, '^\s+|\s+$', '', 'g')) AS t,
                   arg_min({'min_years': min_years, 'max_years': max_years, 'experience_band': experience_band},
                           source_job_id) AS m
            FROM valid_postings GROUP BY experience_text)) e
  ON v.experience_text = e.experience_text
