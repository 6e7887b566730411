-- Outcome of each member removal request against the postings left after withdrawals.
WITH kept AS (SELECT * FROM valid_postings WHERE source_job_id NOT IN (SELECT source_job_id FROM posting_withdrawals)),
     members AS (
         SELECT DISTINCT 'qualification' AS dimension, qualification_name AS name FROM valid_postings
         UNION SELECT DISTINCT 'work_type', work_type_name FROM valid_postings
         UNION SELECT DISTINCT 'preference', preference_name FROM valid_postings
         UNION SELECT DISTINCT 'portal', portal_name FROM valid_postings
         UNION SELECT DISTINCT 'skill', unnest(skills) FROM valid_postings
         UNION SELECT DISTINCT 'benefit', unnest(benefits) FROM valid_postings),
     refs AS (
         SELECT 'qualification' AS dimension, qualification_name AS name, count(*) AS n FROM kept GROUP BY 2
         UNION ALL SELECT 'work_type', work_type_name, count(*) FROM kept GROUP BY 2
         UNION ALL SELECT 'preference', preference_name, count(*) FROM kept GROUP BY 2
         UNION ALL SELECT 'portal', portal_name, count(*) FROM kept GROUP BY 2
         UNION ALL SELECT 'skill', s, count(*) FROM (SELECT unnest(skills) AS s FROM kept) GROUP BY 2
         UNION ALL SELECT 'benefit', b, count(*) FROM (SELECT unnest(benefits) AS b FROM kept) GROUP BY 2),
     decided AS (
         SELECT r.removal_id, r.dimension, r.member_name, CAST(coalesce(f.n, 0) AS BIGINT) AS referencing_postings,
                CASE WHEN m.name IS NULL THEN 'not_found' WHEN coalesce(f.n, 0) > 0 THEN 'in_use' END AS outcome
         FROM member_removals r
         LEFT JOIN members m ON m.dimension = r.dimension AND m.name = r.member_name
         LEFT JOIN refs f ON f.dimension = r.dimension AND f.name = r.member_name)
SELECT removal_id, dimension, member_name, referencing_postings,
       coalesce(outcome, CASE WHEN max(CASE WHEN outcome = 'in_use' THEN 1 ELSE 0 END) OVER (PARTITION BY dimension) = 1
                              THEN 'held' ELSE 'removed' END) AS outcome
FROM decided
