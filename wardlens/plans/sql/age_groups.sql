-- Age band of every admission, upper-inclusive edges 18, 35, 50, 65; NULL age is '65+'.
SELECT
  age,
  CASE WHEN age <= 18 THEN '0-18' WHEN age <= 35 THEN '19-35' WHEN age <= 50 THEN '36-50'
       WHEN age <= 65 THEN '51-65' ELSE '65+' END AS age_group
FROM admissions
