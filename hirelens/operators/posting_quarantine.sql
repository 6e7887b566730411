-- Every rejected source posting with each reason, over all of its versions.
SELECT DISTINCT source_job_id, reason
FROM (
    SELECT source_job_id, unnest(reasons) AS reason FROM checked_versions
    UNION ALL
    SELECT source_job_id, 'conflicting_copies' FROM checked_versions WHERE versions > 1
)
