-- Remote openings per location, their local share and their share of all remote openings.
SELECT country, city, CAST(sum(jobs) AS BIGINT) AS jobs,
       CAST(sum(CASE WHEN work_type_name IN ('Remote') THEN jobs ELSE 0 END) AS BIGINT) AS remote_jobs,
       sum(CASE WHEN work_type_name IN ('Remote') THEN jobs ELSE 0 END) / sum(jobs) AS local_share,
       sum(CASE WHEN work_type_name IN ('Remote') THEN jobs ELSE 0 END)
         / nullif(sum(sum(CASE WHEN work_type_name IN ('Remote') THEN jobs ELSE 0 END)) OVER (), 0) AS share_of_remote
FROM posting_members GROUP BY country, city
