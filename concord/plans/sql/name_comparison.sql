-- Rows the name check compares: register name, live profile name and the latest change-of-name filing.
-- Live JSON is parsed inside an array that a marker closes, so text behind a document makes it NULL.
WITH framed AS (
  SELECT company_number,
         try_parse_json(concat('[', CAST(profile_data AS STRING), ',"~end~"]')) AS profile,
         try_parse_json(concat('[', CAST(filing_history AS STRING), ',"~end~"]')) AS history
  FROM {live_companies}
), live AS (
  SELECT company_number,
         CASE WHEN try_variant_get(profile, '$[1]', 'string') = '~end~' AND try_variant_get(profile, '$[2]', 'variant') IS NULL
              THEN try_variant_get(profile, '$[0]', 'variant') END AS profile,
         CASE WHEN try_variant_get(history, '$[1]', 'string') = '~end~' AND try_variant_get(history, '$[2]', 'variant') IS NULL
              THEN try_variant_get(history, '$[0].items', 'array<variant>') END AS items
  FROM framed
), candidates AS (
  SELECT company_number, profile, items,
         filter(transform(items, (x, i) -> named_struct(
                  'dated', try_variant_get(x, '$.date', 'string') IS NOT NULL,
                  'date', try_variant_get(x, '$.date', 'string'),
                  'neg_pos', -i,
                  'category', try_variant_get(x, '$.category', 'string'))),
                c -> c.category = 'change-of-name') AS changes
  FROM live
), latest AS (
  SELECT company_number, profile,
         get(items, -array_max(transform(changes, c -> struct(c.dated, c.date, c.neg_pos))).neg_pos) AS event
  FROM candidates
)
SELECT r.company_number AS company_number,
       r.company_name AS name_csv,
       try_variant_get(l.profile, '$.company_name', 'string') AS name_api,
       try_variant_get(l.event, '$.date', 'string') AS last_name_change_date,
       try_variant_get(l.event, '$.description_values.description', 'string') AS new_name_from_api,
       l.event AS full_change_event
FROM {register_companies} AS r
JOIN latest AS l ON r.company_number = l.company_number
