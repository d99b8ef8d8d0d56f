-- Age and its degree-two terms for admissions with an age.
SELECT age, [CAST(age AS DOUBLE), CAST(age AS DOUBLE) * CAST(age AS DOUBLE)] AS age_terms
FROM admissions
WHERE age IS NOT NULL
