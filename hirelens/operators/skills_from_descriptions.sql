-- Skill names that stand in a valid posting's description as whole words but not in its skill list.
WITH names AS (
         SELECT DISTINCT trim(regexp_replace(lower(s), '[ \t\n\r]+', ' ', 'g'), ' ') AS skill_name
         FROM (SELECT unnest(skills) AS s FROM valid_postings)),
     texts AS (
         SELECT DISTINCT v.source_job_id, trim(regexp_replace(lower(r.description), '[ \t\n\r]+', ' ', 'g'), ' ') AS description,
                list_transform(v.skills, lambda s: trim(regexp_replace(lower(s), '[ \t\n\r]+', ' ', 'g'), ' ')) AS known
         FROM valid_postings v JOIN job_postings r USING (source_job_id))
SELECT source_job_id, skill_name FROM texts JOIN names ON contains(description, skill_name)
WHERE skill_name <> '' AND NOT list_contains(known, skill_name)
  AND regexp_matches(description, '(^|[^\p{L}\p{Nd}])' || regexp_escape(skill_name) || '([^\p{L}\p{Nd}]|$)')
