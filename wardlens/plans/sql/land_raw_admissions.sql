-- A fresh raw-zone copy holds exactly the admissions rows.
SELECT * FROM admissions
