-- Openings per portal and role, share of the portal and lift against the overall role mix.
SELECT portal_name, role, CAST(sum(jobs) AS BIGINT) AS jobs,
       sum(jobs) / sum(sum(jobs)) OVER (PARTITION BY portal_name) AS share,
       CAST(sum(jobs) * sum(sum(jobs)) OVER () AS DOUBLE)
         / (sum(sum(jobs)) OVER (PARTITION BY portal_name) * sum(sum(jobs)) OVER (PARTITION BY role)) AS lift
FROM posting_members GROUP BY portal_name, role
