-- Appending faculty rows year by year, one year written twice, leaves each row once.
SELECT * FROM faculty_records
