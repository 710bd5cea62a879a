-- Fields the checks read from each stored live record.
WITH live AS (
  SELECT company_number, company_status,
         CASE WHEN json_valid(profile_data) THEN CAST(profile_data AS JSON) END AS profile,
         CASE WHEN json_valid(filing_history) THEN CAST(filing_history AS JSON) END AS history
  FROM live_companies
)
SELECT company_number,
       json_extract_string(profile, '$.company_name') AS profile_name,
       json_extract_string(profile, '$.company_status') AS profile_status,
       json_extract_string(profile, '$.sic_codes[0]') AS first_sic_code,
       CAST(CASE WHEN json_type(history, '$.items') = 'ARRAY' THEN json_array_length(history, '$.items') ELSE 0 END AS INTEGER) AS filing_items
FROM live
