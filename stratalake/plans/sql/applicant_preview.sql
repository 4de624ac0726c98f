SELECT * FROM applicants
ORDER BY applicant_id NULLS FIRST, full_name NULLS FIRST, date_of_birth NULLS FIRST, gender NULLS FIRST,
         email NULLS FIRST, phone NULLS FIRST, province_code NULLS FIRST, programme_code NULLS FIRST,
         exam_score NULLS FIRST, priority_group NULLS FIRST, submitted_at NULLS FIRST, note NULLS FIRST
LIMIT 5
