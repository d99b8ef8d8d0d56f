-- Patients who can be singled out by each choice of what an outsider may know.
WITH people AS (
  SELECT DISTINCT name, age, gender, hospital, date_of_admission FROM admissions WHERE name IS NOT NULL
), choices AS (
  SELECT (bits & 8) > 0 AS a, (bits & 4) > 0 AS g, (bits & 2) > 0 AS h, (bits & 1) > 0 AS d FROM range(1, 16) AS r(bits)
), known AS (
  SELECT concat_ws(',', CASE WHEN a THEN 'age' END, CASE WHEN g THEN 'gender' END, CASE WHEN h THEN 'hospital' END,
      CASE WHEN d THEN 'date_of_admission' END) AS known, name,
    struct_pack(a := CASE WHEN a THEN age END, g := CASE WHEN g THEN gender END, h := CASE WHEN h THEN hospital END,
      d := CASE WHEN d THEN date_of_admission END) AS facts
  FROM people, choices
), grouped AS (
  SELECT known, facts, count(DISTINCT name) AS n, min(name) AS name FROM known GROUP BY known, facts
)
SELECT known, count(*) AS groups, (SELECT count(DISTINCT name) FROM people) AS patients,
  count(DISTINCT CASE WHEN n = 1 THEN name END) AS singled_out,
  count(DISTINCT CASE WHEN n = 1 THEN name END) / (SELECT count(DISTINCT name) FROM people) AS share
FROM grouped GROUP BY known
