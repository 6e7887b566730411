-- Yearly salaries in the base currency by each posting's latest terms and the latest rate up to its day.
WITH terms AS (
         SELECT source_job_id, lower(trim(arg_max(struct_pack(c := currency), terms_id).c, E' \t\n\r')) AS currency,
                lower(trim(arg_max(struct_pack(p := pay_period), terms_id).p, E' \t\n\r')) AS period
         FROM salary_terms GROUP BY source_job_id),
     rates AS (
         SELECT lower(trim(currency, E' \t\n\r')) AS currency, rate_date, arg_max(rate, rate_id) AS rate
         FROM exchange_rates WHERE rate_date IS NOT NULL AND rate > 0 GROUP BY ALL),
     asked AS (
         SELECT v.source_job_id, v.min_salary, v.max_salary, t.currency, v.posted_date,
                CASE WHEN t.currency IS NULL THEN NULL WHEN t.period = 'year' THEN 1 WHEN t.period = 'month' THEN 12
                     WHEN t.period = 'week' THEN 52 WHEN t.period = 'day' THEN 260 WHEN t.period = 'hour' THEN 2080 END AS times
         FROM valid_postings v LEFT JOIN terms t USING (source_job_id)),
     valued AS (
         SELECT a.*, CASE WHEN a.currency = 'crd' THEN 1.0 ELSE CAST(r.rate AS DOUBLE) END AS rate
         FROM asked a ASOF LEFT JOIN rates r ON a.currency = r.currency AND a.posted_date >= r.rate_date)
SELECT source_job_id, CASE WHEN times IS NULL THEN 'no_terms' WHEN rate IS NULL THEN 'no_rate' ELSE 'converted' END AS status,
       CAST(min_salary AS DOUBLE) * rate * times AS min_yearly, CAST(max_salary AS DOUBLE) * rate * times AS max_yearly
FROM valued
