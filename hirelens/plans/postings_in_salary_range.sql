-- Valid postings whose salary range overlaps 60,000 to 80,000.
SELECT source_job_id, min_salary, max_salary FROM valid_postings
WHERE min_salary <= 80000 AND max_salary >= 60000
