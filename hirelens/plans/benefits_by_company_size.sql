-- Postings, benefit mentions and distinct benefits per company_size.
SELECT company_size, count(*) AS postings, CAST(sum(len(benefits)) AS BIGINT) AS mentions,
       coalesce(len(list_distinct(flatten(list(benefits)))), 0) AS distinct_benefits,
       CAST(sum(len(benefits)) AS DOUBLE) / count(*) AS benefits_per_posting
FROM posting_members GROUP BY company_size
