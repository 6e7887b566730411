-- Per portal, delivered rows arriving more than 30 days after the start of the posting day.
SELECT portal_name, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(CAST(posted_date AS TIMESTAMP)) > 30 * 86400000000) AS late_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(CAST(posted_date AS TIMESTAMP)) > 30 * 86400000000)
         / count(*) AS late_share,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(CAST(posted_date AS TIMESTAMP))) / 86400000000) AS INTEGER) AS max_delay_days
FROM job_postings WHERE posted_date IS NOT NULL GROUP BY portal_name
