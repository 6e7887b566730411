-- Postings, skill mentions and distinct skills per industry.
SELECT industry, count(*) AS postings, CAST(sum(len(skills)) AS BIGINT) AS mentions,
       coalesce(len(list_distinct(flatten(list(skills)))), 0) AS distinct_skills,
       CAST(sum(len(skills)) AS DOUBLE) / count(*) AS skills_per_posting
FROM posting_members GROUP BY industry
