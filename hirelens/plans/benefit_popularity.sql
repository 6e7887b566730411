-- Valid postings listing each benefit.
SELECT benefit AS benefit_name, count(*) AS postings
FROM (SELECT unnest(benefits) AS benefit FROM posting_members) GROUP BY benefit
