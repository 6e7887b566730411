-- Valid postings dated 2021-01-01 to 2023-12-31.
SELECT source_job_id, posted_date FROM valid_postings
WHERE posted_date BETWEEN DATE '2021-01-01' AND DATE '2023-12-31'
