-- Kept postings per posting day and portal, split by arrival within or after 30 days.
WITH c AS (SELECT * FROM checked_versions WHERE len(reasons) = 0),
     firsts AS (SELECT source_job_id, min(ingested_at) AS t FROM c GROUP BY source_job_id),
     at_first AS (SELECT c.* FROM c JOIN firsts f ON c.source_job_id = f.source_job_id AND c.ingested_at = f.t),
     kept AS (SELECT source_job_id, any_value(ingested_at) AS ingested_at, any_value(posted_date) AS posted_date,
                     any_value(portal_name) AS portal_name
              FROM at_first GROUP BY source_job_id HAVING count(*) = 1),
     flagged AS (SELECT *, epoch_us(ingested_at) - epoch_us(CAST(posted_date AS TIMESTAMP)) > 30 * 86400000000 AS late
                 FROM kept)
SELECT posted_date, portal_name, count(*) FILTER (WHERE NOT late) AS on_time, count(*) FILTER (WHERE late) AS late
FROM flagged GROUP BY posted_date, portal_name
