-- Post town of each delivered line against the live office address, with the latest address filing.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
na AS (SELECT unnest(['', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS token),
lines AS (
  SELECT DISTINCT source_file, line_no,
         CASE WHEN company_number IS NULL OR company_number IN (SELECT token FROM na) THEN '' ELSE substring(trim(company_number, w), 1, 20) END AS company_number,
         CASE WHEN reg_address_post_town NOT IN (SELECT token FROM na) THEN nullif(trim(reg_address_post_town, w), '') END AS town_csv
  FROM register_rows, ws
), live AS (
  SELECT company_number,
         CASE WHEN json_valid(profile_data) THEN CAST(profile_data AS JSON) END AS profile,
         CASE WHEN json_valid(filing_history) THEN CAST(filing_history AS JSON) END AS history
  FROM live_companies
), offices AS (
  SELECT company_number,
         nullif(trim(json_extract_string(profile, '$.registered_office_address.locality'), w), '') AS town_api,
         CASE WHEN json_type(history, '$.items') = 'ARRAY' THEN list_max(list_transform(
           list_filter(json_extract(history, '$.items[*]'), lambda x: json_extract_string(x, '$.category') = 'address'),
           lambda x: json_extract_string(x, '$.date'))) END AS last_address_change_date
  FROM live, ws
)
SELECT source_file, line_no, company_number, town_csv, town_api,
       coalesce(lower(town_csv) = lower(town_api), false) AS is_match, last_address_change_date
FROM lines JOIN offices USING (company_number)
