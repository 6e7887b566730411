-- The twenty skill pairs listed together by the most postings.
SELECT * FROM (
    SELECT skill_a, skill_b, count(*) AS postings,
           CAST(row_number() OVER (ORDER BY count(*) DESC, skill_a, skill_b) AS INTEGER) AS rank
    FROM (SELECT a.s AS skill_a, b.s AS skill_b
          FROM (SELECT source_job_id, unnest(skills) AS s FROM posting_members) a
          JOIN (SELECT source_job_id, unnest(skills) AS s FROM posting_members) b
            ON a.source_job_id = b.source_job_id AND a.s < b.s)
    GROUP BY skill_a, skill_b
) WHERE rank <= 20
