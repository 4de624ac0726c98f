SELECT programme_code, count(DISTINCT applicant_id) AS applicants, count(*) AS rows
FROM (SELECT DISTINCT * FROM applicants) t WHERE programme_code IS NOT NULL GROUP BY 1
