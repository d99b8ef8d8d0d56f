-- Header fields of each upload file (line 1) with snake_case column names.
WITH headers AS (
  SELECT file_name, string_split(line, ',') AS parts FROM upload_lines WHERE line_no = 1
), fields AS (
  SELECT file_name, unnest(range(1, len(parts) + 1)) AS position, unnest(parts) AS raw_header FROM headers
)
SELECT
  file_name,
  CAST(position AS INTEGER) AS position,
  raw_header,
  regexp_replace(
    regexp_replace(regexp_replace(lower(raw_header), '[^a-z0-9_\s]', '', 'g'), '^\s+|\s+$', '', 'g'),
    '\s+', '_', 'g') AS column_name
FROM fields
