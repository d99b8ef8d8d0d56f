-- Rows per admission type and share at one decimal, dividing before multiplying by 100.
WITH grouped AS (SELECT admission_type, count(*) AS counts FROM admissions GROUP BY admission_type)
SELECT
  admission_type,
  counts,
  CAST(round(CAST(CAST(CAST(counts AS DOUBLE) / (SELECT count(*) FROM admissions) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS percentages
FROM grouped
