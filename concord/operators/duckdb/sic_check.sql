-- Per-pair industry-code comparison.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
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
)
SELECT company_number, sic_csv, sic_api, sic_csv_clean, sic_api_clean, sic_label, is_match FROM sic_rows
