-- Fields are found with the leading comma of each, then quotes are taken off.
WITH split AS (
  SELECT *, string_split(header, ',') AS names,
    list_transform(regexp_extract_all(',' || line, ',((?:[^",]|"[^"]*")*)', 1), lambda f:
      nullif(CASE WHEN f LIKE '"%"' AND length(f) > 1 THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS fields
  FROM csv_lines),
named AS (
  SELECT *, fields[list_position(names, 'dispute_id')] AS id,
    fields[list_position(names, 'initiated_on')] AS opened
  FROM split),
judged AS (
  SELECT source_file, line, CASE WHEN len(names) <> len(fields) THEN ['field_count'] ELSE
    list_concat(CASE WHEN id IS NULL THEN ['dispute_id'] ELSE [] END,
      CASE WHEN opened IS NOT NULL AND NOT (regexp_full_match(opened, '\d{4}-\d\d-\d\d') AND try_cast(opened AS DATE) IS NOT NULL)
        THEN ['initiated_on'] ELSE [] END,
      list_filter(['provider_won', 'is_batched'], lambda c: fields[list_position(names, c)] NOT IN ('true', 'false')),
      list_filter(['qpa', 'provider_offer', 'payer_offer', 'idre_fee'], lambda c:
        NOT regexp_full_match(fields[list_position(names, c)], '-?[0-9]+([.][0-9]{1,2})?'))) END AS faults
  FROM named)
SELECT * FROM judged WHERE len(faults) > 0
