-- Rows removed from and remaining in the fact and both bridges after applying all withdrawals.
WITH gone AS (SELECT * FROM valid_postings WHERE source_job_id IN (SELECT source_job_id FROM posting_withdrawals)),
     kept AS (SELECT * FROM valid_postings WHERE source_job_id NOT IN (SELECT source_job_id FROM posting_withdrawals))
SELECT 'fact_job_posting' AS table_name, (SELECT count(*) FROM gone) AS removed, (SELECT count(*) FROM kept) AS remaining
UNION ALL
SELECT 'bridge_job_skill', (SELECT coalesce(sum(len(skills)), 0) FROM gone), (SELECT coalesce(sum(len(skills)), 0) FROM kept)
UNION ALL
SELECT 'bridge_job_benefit', (SELECT coalesce(sum(len(benefits)), 0) FROM gone), (SELECT coalesce(sum(len(benefits)), 0) FROM kept)
