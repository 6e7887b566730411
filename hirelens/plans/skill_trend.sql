-- Each skill's yearly share of valid postings with the change from the previous year.
WITH span AS (SELECT min(year) AS lo, max(year) AS hi FROM posting_members),
     years AS (SELECT unnest(range(lo, hi + 1)) AS y FROM span),
     totals AS (SELECT year AS y, count(*) AS n FROM posting_members GROUP BY year),
     sk AS (SELECT DISTINCT unnest(skills) AS skill_name FROM posting_members),
     cells AS (SELECT skill_name, y, count(*) AS postings
               FROM (SELECT unnest(skills) AS skill_name, year AS y FROM posting_members) GROUP BY ALL),
     filled AS (SELECT s.skill_name, yr.y, coalesce(c.postings, 0) AS postings,
                       CAST(coalesce(c.postings, 0) AS DOUBLE) / t.n AS share
                FROM sk s CROSS JOIN years yr
                LEFT JOIN cells c ON c.skill_name = s.skill_name AND c.y = yr.y
                LEFT JOIN totals t ON t.y = yr.y)
SELECT skill_name, CAST(y AS INTEGER) AS year, postings, share,
       share - lag(share) OVER (PARTITION BY skill_name ORDER BY y) AS share_change
FROM filled
