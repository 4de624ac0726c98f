SELECT DISTINCT * FROM applicants
WHERE applicant_id IS NOT NULL AND full_name IS NOT NULL AND date_of_birth IS NOT NULL AND gender IS NOT NULL
  AND email IS NOT NULL AND phone IS NOT NULL AND province_code IS NOT NULL AND programme_code IS NOT NULL
  AND exam_score IS NOT NULL AND priority_group IS NOT NULL AND submitted_at IS NOT NULL AND note IS NOT NULL
