-- The ten skills whose posting counts grew fastest into the last complete year.
WITH target AS (SELECT CASE WHEN month(max(posted_date)) = 12 AND day(max(posted_date)) = 31
                            THEN year(max(posted_date)) ELSE year(max(posted_date)) - 1 END AS y
                FROM posting_members),
     g AS (SELECT skill_name,
                  count(*) FILTER (WHERE year = y - 1) AS previous,
                  count(*) FILTER (WHERE year = y) AS current
           FROM (SELECT unnest(skills) AS skill_name, year FROM posting_members), target GROUP BY skill_name)
SELECT * FROM (
    SELECT skill_name, previous, current, CAST(current - previous AS DOUBLE) / nullif(previous, 0) AS growth,
           CAST(row_number() OVER (ORDER BY CAST(current - previous AS DOUBLE) / nullif(previous, 0) DESC NULLS LAST,
                                   current DESC, skill_name) AS INTEGER) AS rank
    FROM g
) WHERE rank <= 10
