-- Rows the industry-code check compares: register SIC text against the first live SIC code.
-- Live JSON is parsed inside an array that a marker closes, so text behind a document makes it NULL.
WITH live AS (
  SELECT company_number,
         try_parse_json(concat('[', CAST(profile_data AS STRING), ',"~end~"]')) AS framed
  FROM {live_companies}
)
SELECT r.company_number AS company_number,
       r.sic_code AS sic_csv,
       CASE WHEN try_variant_get(l.framed, '$[1]', 'string') = '~end~' AND try_variant_get(l.framed, '$[2]', 'variant') IS NULL
            THEN try_variant_get(l.framed, '$[0].sic_codes[0]', 'string') END AS sic_api
FROM {register_companies} AS r
JOIN live AS l ON r.company_number = l.company_number
