-- All three verdicts per pair.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
live AS (
  SELECT company_number, company_status,
         CASE WHEN json_valid(profile_data) THEN CAST(profile_data AS JSON) END AS profile,
         CASE WHEN json_valid(filing_history) THEN CAST(filing_history AS JSON) END AS history
  FROM live_companies
),
items AS (
  SELECT company_number,
         CASE WHEN json_type(history, '$.items') = 'ARRAY' THEN json_extract(history, '$.items[*]') END AS items
  FROM live
), expanded AS (
  SELECT company_number, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS pos FROM items
), changes AS (
  SELECT company_number, pos, item, json_extract_string(item, '$.date') AS change_date,
         json_extract_string(item, '$.description_values.description') AS new_name
  FROM expanded WHERE json_extract_string(item, '$.category') = 'change-of-name'
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY company_number ORDER BY change_date DESC NULLS LAST, pos) AS rn
    FROM changes) WHERE rn = 1
),
status_rows AS (
  SELECT r.company_number, r.company_status AS status_csv, l.company_status AS status_api,
         coalesce(lower(r.company_status) = lower(l.company_status), false) AS is_match
  FROM register_companies r JOIN live_companies l ON r.company_number = l.company_number
),
sic_pairs AS (
  SELECT r.company_number, r.sic_code AS sic_csv,
         json_extract_string(CASE WHEN json_valid(l.profile_data) THEN CAST(l.profile_data AS JSON) END, '$.sic_codes[0]') AS sic_api
  FROM register_companies r JOIN live_companies l ON r.company_number = l.company_number
), sic_clean AS (
  SELECT company_number, sic_csv, sic_api,
         coalesce(nullif(regexp_extract(sic_csv, '\p{Nd}+'), ''), 'MISSING') AS sic_csv_clean,
         CASE WHEN trim(sic_api, w) IS NULL OR trim(sic_api, w) IN ('', 'nan', 'None') THEN 'MISSING'
              ELSE trim(sic_api, w) END AS sic_api_clean,
         coalesce(sic_csv, 'MISSING') AS sic_label
  FROM sic_pairs, ws
), sic_rows AS (
  SELECT *, sic_csv_clean = sic_api_clean AS is_match FROM sic_clean
),
name_rows AS (
  SELECT r.company_number,
         trim(coalesce(r.company_name, 'None'), w) AS name_csv,
         trim(coalesce(json_extract_string(l.profile, '$.company_name'), 'None'), w) AS name_api,
         trim(coalesce(r.company_name, 'None'), w) = trim(coalesce(json_extract_string(l.profile, '$.company_name'), 'None'), w) AS is_match,
         c.change_date AS last_name_change_date,
         c.new_name AS new_name_from_api,
         c.item AS full_change_event
  FROM register_companies r
  JOIN live l ON r.company_number = l.company_number
  LEFT JOIN latest c ON c.company_number = l.company_number
  CROSS JOIN ws
),
flags AS (
  SELECT s.company_number, s.is_match AS status_match, c.is_match AS sic_match, n.is_match AS name_match
  FROM status_rows s JOIN sic_rows c ON s.company_number = c.company_number
  JOIN name_rows n ON s.company_number = n.company_number
)
SELECT company_number, status_match, sic_match, name_match,
       CAST(CAST(NOT status_match AS INTEGER) + CAST(NOT sic_match AS INTEGER) + CAST(NOT name_match AS INTEGER) AS INTEGER) AS failed_checks
FROM flags
