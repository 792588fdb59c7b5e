-- A layer written from survey_payloads and read back equals survey_payloads.
SELECT * FROM survey_payloads
