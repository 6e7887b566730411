-- Postings that arrived while a saved search was active, in its country, with any or all of its skills.
WITH s AS (SELECT *, list_distinct(skills) AS wanted FROM saved_searches),
     pairs AS (
         SELECT s.search_id, v.source_job_id, s.match, len(s.wanted) AS n, CAST(len(list_intersect(s.wanted, v.skills)) AS INTEGER) AS matched
         FROM s JOIN valid_postings v
           ON v.ingested_at >= s.active_from AND (s.active_until IS NULL OR v.ingested_at < s.active_until)
          AND (s.country IS NULL OR v.country = s.country))
SELECT search_id, source_job_id, matched FROM pairs
WHERE matched > 0 AND (match = 'any' OR (match = 'all' AND matched = n))
