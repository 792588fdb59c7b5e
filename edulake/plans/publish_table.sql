-- The published course codebook equals the course codebook.
SELECT code, label FROM course_codes
