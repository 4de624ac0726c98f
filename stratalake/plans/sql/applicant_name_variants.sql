WITH d AS (SELECT DISTINCT * FROM applicants WHERE full_name IS NOT NULL),
k AS (SELECT *, lower(regexp_replace(trim(nfc_normalize(full_name)), '\s+', ' ', 'g')) AS name_key FROM d)
SELECT applicant_id, name_key, count(*) AS variants
FROM k
GROUP BY name_key, applicant_id, date_of_birth, gender, email, phone, province_code, programme_code, exam_score,
         priority_group, submitted_at, note
HAVING count(*) > 1
