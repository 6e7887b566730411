-- The ten industries whose openings grew fastest into the last complete year.
WITH target AS (SELECT CASE WHEN month(max(posted_date)) = 12 AND day(max(posted_date)) = 31
                            THEN year(max(posted_date)) ELSE year(max(posted_date)) - 1 END AS y
                FROM posting_members),
     g AS (SELECT industry,
                  CAST(sum(CASE WHEN year = y - 1 THEN jobs ELSE 0 END) AS BIGINT) AS previous,
                  CAST(sum(CASE WHEN year = y THEN jobs ELSE 0 END) AS BIGINT) AS current
           FROM posting_members, target GROUP BY industry)
SELECT * FROM (
    SELECT industry, previous, current, CAST(current - previous AS DOUBLE) / nullif(previous, 0) AS growth,
           CAST(row_number() OVER (ORDER BY CAST(current - previous AS DOUBLE) / nullif(previous, 0) DESC NULLS LAST,
                                   current DESC, industry ASC NULLS LAST) AS INTEGER) AS rank
    FROM g
) WHERE rank <= 10
