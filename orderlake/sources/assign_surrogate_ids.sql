-- New ids for seed lines whose first field is empty, per file in line order, after the file's
-- largest whole-number first field.
WITH l AS (SELECT file, line_no, regexp_replace(line, '\r$', '') AS text FROM csv_lines),
     f AS (SELECT file, line_no, regexp_extract(text, '^("(?:[^"]|"")*"|[^,]*)', 1) AS token
           FROM l WHERE line_no > 1 AND text <> ''),
     v AS (SELECT file, line_no,
                  CASE WHEN regexp_full_match(token, '"(?:[^"]|"")*"')
                       THEN replace(token[2:length(token) - 1], '""', '"') ELSE token END AS first
           FROM f),
     offsets AS (SELECT file, max(CAST(regexp_replace(first, '\.0$', '') AS DECIMAL(38, 0))) AS start
                 FROM v WHERE regexp_full_match(first, '[0-9]+(\.0)?') GROUP BY file)
SELECT v.file, v.line_no,
       CAST(coalesce(offsets.start, 0) + row_number() OVER (PARTITION BY v.file ORDER BY v.line_no) AS BIGINT) AS new_id
FROM v LEFT JOIN offsets ON offsets.file = v.file
WHERE v.first = ''
