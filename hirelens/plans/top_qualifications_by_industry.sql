-- The three qualifications with most openings per industry, with their share.
SELECT * FROM (
    SELECT industry, qualification_name, CAST(sum(jobs) AS BIGINT) AS jobs,
           sum(jobs) / sum(sum(jobs)) OVER (PARTITION BY industry) AS share,
           CAST(row_number() OVER (PARTITION BY industry ORDER BY sum(jobs) DESC, qualification_name) AS INTEGER) AS rank
    FROM posting_members GROUP BY industry, qualification_name
) WHERE rank <= 3
