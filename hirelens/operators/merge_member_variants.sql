-- Members whose names equal another's but for case and white space, and the name that is kept.
WITH named AS (
    SELECT 'company' AS dimension, source_job_id, company_name AS name FROM valid_postings
    UNION ALL SELECT 'qualification', source_job_id, qualification_name FROM valid_postings
    UNION ALL SELECT 'work_type', source_job_id, work_type_name FROM valid_postings
    UNION ALL SELECT 'preference', source_job_id, preference_name FROM valid_postings
    UNION ALL SELECT 'portal', source_job_id, portal_name FROM valid_postings
    UNION ALL SELECT 'skill', source_job_id, unnest(skills) FROM valid_postings
    UNION ALL SELECT 'benefit', source_job_id, unnest(benefits) FROM valid_postings),
     plain AS (SELECT *, lower(regexp_replace(trim(name, E' \t\n\r'), '[ \t\n\r]+', ' ', 'g')) AS same FROM named),
     members AS (SELECT dimension, same, name, count(*) AS postings FROM plain GROUP BY ALL),
     kept AS (SELECT dimension, same, first(name ORDER BY postings DESC, name) AS kept_name
              FROM members GROUP BY dimension, same),
     after AS (SELECT dimension, same, count(DISTINCT source_job_id) AS kept_postings FROM plain GROUP BY dimension, same)
SELECT dimension, name AS member_name, kept_name, postings, kept_postings
FROM members JOIN kept USING (dimension, same) JOIN after USING (dimension, same)
WHERE name <> kept_name
