-- Per request, the three countries and industries with most matching jobs within budget.
WITH req AS (SELECT request_id, budget, role, list_distinct(skills) AS skills, len(list_distinct(skills)) AS s
             FROM market_requests),
     hits AS (
         SELECT r.request_id, p.country, p.industry,
                r.s, p.jobs * len(list_intersect(r.skills, p.skills)) AS w
         FROM req r JOIN posting_members p
           ON p.role = r.role AND p.avg_salary <= r.budget AND len(list_intersect(r.skills, p.skills)) > 0),
     scores AS (
         SELECT request_id, 'country' AS dimension, country AS value, CAST(sum(w) AS DOUBLE) / any_value(s) AS score
         FROM hits GROUP BY request_id, country
         UNION ALL
         SELECT request_id, 'industry', industry, CAST(sum(w) AS DOUBLE) / any_value(s)
         FROM hits WHERE industry IS NOT NULL GROUP BY request_id, industry)
SELECT request_id, dimension, value, score, rank FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY request_id, dimension ORDER BY score DESC, value) AS INTEGER) AS rank
    FROM scores)
WHERE rank <= 3
