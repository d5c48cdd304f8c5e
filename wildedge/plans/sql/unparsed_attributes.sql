-- Attribute texts that are neither empty nor a readable two-character code.
SELECT atributos, CAST(count(*) AS BIGINT) AS n_rows
FROM cover_values
WHERE edition = 's2005' AND atributos IS NOT NULL AND length(trim(atributos, ' ')) > 0
  AND NOT regexp_full_match(trim(atributos, ' '), '[0-9]{2}|[+-][0-9]')
GROUP BY atributos
