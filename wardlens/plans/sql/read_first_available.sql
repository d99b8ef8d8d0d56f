-- With no landed copy yet, the first available source is the admissions table itself.
SELECT * FROM admissions
