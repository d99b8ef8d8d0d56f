-- The admission mix over admission type labels translated by exact match.
WITH translated AS (
  SELECT CASE admission_type WHEN 'Elective' THEN 'Tự nguyện' WHEN 'Emergency' THEN 'Cấp cứu'
              WHEN 'Urgent' THEN 'Khẩn cấp' ELSE admission_type END AS admission_type
  FROM admissions
), grouped AS (SELECT admission_type, count(*) AS counts FROM translated GROUP BY admission_type)
SELECT
  admission_type,
  counts,
  CAST(round(CAST(CAST(CAST(counts AS DOUBLE) / (SELECT count(*) FROM admissions) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS percentages
FROM grouped
