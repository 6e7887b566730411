-- One row per valid posting and distinct skill it lists.
SELECT source_job_id, unnest(skills) AS skill_name FROM valid_postings
