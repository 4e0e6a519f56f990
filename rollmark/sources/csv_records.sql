-- The fields of every non-empty record of every CSV file, beside those of the file's first record, its header.
WITH lines AS (
    SELECT file_name,
           list_filter(
               list_transform(
                   regexp_extract_all(regexp_replace(file_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])+\n?'),
                   lambda line: regexp_replace(line, '\r?\n\z', '')),
               lambda line: line <> '') AS records
    FROM assessment_files
), records AS (
    SELECT file_name, unnest(range(len(records))) AS record_no,
           list_transform(
               regexp_extract_all(',' || unnest(records), ',((?:"[^"]*"|[^",])*)', 1),
               lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM lines
)
SELECT *, first(fields) OVER (PARTITION BY file_name ORDER BY record_no) AS header FROM records
