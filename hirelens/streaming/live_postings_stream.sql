-- Kept postings that no withdrawal names at or after their arrival.
WITH c AS (SELECT * FROM checked_versions WHERE len(reasons) = 0),
     firsts AS (SELECT source_job_id, min(ingested_at) AS t FROM c GROUP BY source_job_id),
     at_first AS (SELECT c.* FROM c JOIN firsts f ON c.source_job_id = f.source_job_id AND c.ingested_at = f.t),
     kept AS (SELECT source_job_id, any_value(ingested_at) AS ingested_at FROM at_first
              GROUP BY source_job_id HAVING count(*) = 1)
SELECT source_job_id, ingested_at FROM kept k
WHERE NOT EXISTS (SELECT 1 FROM posting_withdrawals w
                  WHERE w.source_job_id = k.source_job_id AND w.withdrawn_at >= k.ingested_at)
