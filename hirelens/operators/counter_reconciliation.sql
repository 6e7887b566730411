-- Valid postings whose declared skill or benefit count differs from the list they carry.
SELECT source_job_id, counter, declared, actual FROM (
    SELECT source_job_id, 'skill_count' AS counter, skill_count AS declared,
           len(list_distinct(coalesce(skills, []))) AS actual
    FROM checked_versions WHERE versions = 1 AND len(reasons) = 0
    UNION ALL
    SELECT source_job_id, 'benefit_count', benefit_count, len(list_distinct(coalesce(benefits, [])))
    FROM checked_versions WHERE versions = 1 AND len(reasons) = 0
) WHERE declared IS NOT NULL AND declared <> actual
