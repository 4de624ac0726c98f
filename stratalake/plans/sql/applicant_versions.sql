SELECT applicant_id, count(*) AS versions, count(DISTINCT programme_code) AS programmes,
       max(submitted_at) AS latest_submitted
FROM (SELECT DISTINCT * FROM applicants) t GROUP BY 1 HAVING count(*) > 1
