-- One row per valid posting and distinct benefit it lists.
SELECT source_job_id, unnest(benefits) AS benefit_name FROM valid_postings
