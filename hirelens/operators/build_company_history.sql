-- Periods of equal company attributes, a day's attributes being those of its lowest source id.
WITH days AS (
         SELECT company_name, posted_date, count(*) AS n,
                arg_min({'s': company_size, 'i': industry, 'c': sector, 'w': website, 't': ticker}, source_job_id) AS a
         FROM valid_postings GROUP BY ALL),
     flagged AS (
         SELECT *, CASE WHEN lag(posted_date) OVER w IS NULL
                          OR a.s IS DISTINCT FROM (lag(a) OVER w).s OR a.i IS DISTINCT FROM (lag(a) OVER w).i
                          OR a.c IS DISTINCT FROM (lag(a) OVER w).c OR a.w IS DISTINCT FROM (lag(a) OVER w).w
                          OR a.t IS DISTINCT FROM (lag(a) OVER w).t THEN 1 ELSE 0 END AS new_period
         FROM days WINDOW w AS (PARTITION BY company_name ORDER BY posted_date)),
     numbered AS (SELECT *, sum(new_period) OVER (PARTITION BY company_name ORDER BY posted_date) AS period FROM flagged),
     spans AS (
         SELECT company_name, period, min(posted_date) AS valid_from, arg_min(a, posted_date) AS a, CAST(sum(n) AS BIGINT) AS postings
         FROM numbered GROUP BY company_name, period)
SELECT company_name, valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY company_name ORDER BY valid_from) - INTERVAL 1 DAY AS DATE) AS valid_to,
       a.s AS company_size, a.i AS industry, a.c AS sector, a.w AS website, a.t AS ticker, postings
FROM spans
