-- Each distinct non-null salary text with its decimal value and whether it is accepted.
SELECT raw_text, v AS value, v IS NOT NULL AS accepted
FROM (SELECT raw_text,
             CASE WHEN regexp_full_match(regexp_replace(raw_text, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
                  THEN try_cast(regexp_replace(raw_text, '^\s+|\s+$', '', 'g') AS DECIMAL(12, 2)) END AS v
      FROM (SELECT min_salary AS raw_text FROM job_postings UNION SELECT max_salary FROM job_postings)
      WHERE raw_text IS NOT NULL)
