-- Raw values of each register/live pair.
WITH live AS (
  SELECT company_number, company_status,
         CASE WHEN json_valid(profile_data) THEN CAST(profile_data AS JSON) END AS profile,
         CASE WHEN json_valid(filing_history) THEN CAST(filing_history AS JSON) END AS history
  FROM live_companies
)
SELECT r.company_number, r.company_name AS name_csv, r.company_status AS status_csv, r.sic_code AS sic_csv,
       json_extract_string(l.profile, '$.company_name') AS name_api, l.company_status AS status_api,
       json_extract_string(l.profile, '$.sic_codes[0]') AS sic_api
FROM register_companies r JOIN live l ON r.company_number = l.company_number
