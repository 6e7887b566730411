-- Openings per role and stated preference with their share of the role's openings.
SELECT role, preference_name, CAST(sum(jobs) AS BIGINT) AS jobs,
       sum(jobs) / sum(sum(jobs)) OVER (PARTITION BY role) AS share
FROM posting_members GROUP BY role, preference_name
