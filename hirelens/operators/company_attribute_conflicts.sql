-- Companies whose valid postings disagree on their attributes.
SELECT company_name,
       count(DISTINCT (company_size, industry, sector, website, ticker)) AS versions,
       count(*) AS postings,
       arg_min({'i': industry}, source_job_id).i AS chosen_industry
FROM valid_postings GROUP BY company_name
HAVING count(DISTINCT (company_size, industry, sector, website, ticker)) >= 2
