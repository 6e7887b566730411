-- Days from posting to its earliest withdrawal after arrival.
SELECT portal_name, reason, count(*) AS withdrawn, avg(days) AS avg_days, CAST(median(days) AS DOUBLE) AS median_days
FROM (SELECT v.portal_name, w.reason, date_diff('day', v.posted_date, CAST(w.withdrawn_at AS DATE)) AS days,
             row_number() OVER (PARTITION BY v.source_job_id ORDER BY w.withdrawn_at, w.withdrawal_id) AS n
      FROM valid_postings v JOIN posting_withdrawals w
        ON v.source_job_id = w.source_job_id AND w.withdrawn_at >= v.ingested_at)
WHERE n = 1
GROUP BY portal_name, reason
