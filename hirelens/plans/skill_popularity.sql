-- Valid postings listing each skill.
SELECT skill AS skill_name, count(*) AS postings
FROM (SELECT unnest(skills) AS skill FROM posting_members) GROUP BY skill
