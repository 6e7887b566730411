-- The five most demanded skills within each industry.
SELECT * FROM (
    SELECT industry, skill AS skill_name, count(*) AS postings,
           CAST(row_number() OVER (PARTITION BY industry ORDER BY count(*) DESC, skill) AS INTEGER) AS rank
    FROM (SELECT industry, unnest(skills) AS skill FROM posting_members) GROUP BY industry, skill
) WHERE rank <= 5
