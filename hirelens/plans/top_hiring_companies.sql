-- The ten companies advertising the most openings.
SELECT * FROM (
    SELECT company_name, count(*) AS postings, CAST(sum(jobs) AS BIGINT) AS jobs,
           CAST(row_number() OVER (ORDER BY sum(jobs) DESC, count(*) DESC, company_name) AS INTEGER) AS rank
    FROM posting_members GROUP BY company_name
) WHERE rank <= 10
