-- Least-squares slope of each skill's monthly postings over the last 24 complete months,
-- with a forecast three months past the window, top ten by slope.
WITH last_day AS (SELECT max(posted_date) AS d, min(posted_date) AS d0 FROM posting_members),
     win AS (SELECT greatest(year(d0) * 12 + month(d0) - 1,
                             year(d) * 12 + month(d) - 1 - CASE WHEN last_day(d) = d THEN 0 ELSE 1 END - 23) AS lo,
                    year(d) * 12 + month(d) - 1 - CASE WHEN last_day(d) = d THEN 0 ELSE 1 END AS hi
             FROM last_day),
     sk AS (SELECT DISTINCT unnest(skills) AS skill_name FROM posting_members),
     cells AS (SELECT skill_name, idx - lo AS x, count(*) AS y
               FROM (SELECT unnest(skills) AS skill_name, year * 12 + month - 1 AS idx FROM posting_members), win
               WHERE idx BETWEEN lo AND hi GROUP BY ALL),
     sums AS (SELECT s.skill_name, CAST(coalesce(sum(c.y), 0) AS BIGINT) AS sy,
                     CAST(coalesce(sum(c.x * c.y), 0) AS BIGINT) AS sxy
              FROM sk s LEFT JOIN cells c ON c.skill_name = s.skill_name GROUP BY s.skill_name),
     fit AS (SELECT skill_name, m,
                    CASE WHEN m >= 2 THEN (CAST(m * sxy AS DOUBLE) - CAST(m * (m - 1) / 2 * sy AS DOUBLE))
                         / (CAST(m * ((m - 1) * m * (2 * m - 1) / 6) AS DOUBLE) - CAST((m * (m - 1) / 2) * (m * (m - 1) / 2) AS DOUBLE))
                    END AS slope,
                    CAST(sy AS DOUBLE) / m AS mean_y
             FROM sums, (SELECT CAST(hi - lo + 1 AS BIGINT) AS m FROM win))
SELECT * FROM (
    SELECT skill_name, slope,
           CASE WHEN slope IS NOT NULL THEN greatest(0.0, mean_y + slope * ((m - 1 + 3) - (m - 1) / 2.0)) END AS forecast,
           CAST(row_number() OVER (ORDER BY slope DESC NULLS LAST, skill_name) AS INTEGER) AS rank
    FROM fit
) WHERE rank <= 10
