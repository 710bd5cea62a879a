-- Totals of the three checks after loading the whole delivery and rebuilding the live table for its keys.
WITH ws0 AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
lines AS (
  SELECT source_file, line_no,
         substring(trim(CASE WHEN company_number IS NULL OR company_number IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN '' ELSE company_number END, w), 1, 20) AS company_number,
         substring(trim(CASE WHEN company_name IS NULL OR company_name IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN '' ELSE company_name END, w), 1, 255) AS company_name,
         substring(trim(CASE WHEN company_category IS NULL OR company_category IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN '' ELSE company_category END, w), 1, 100) AS company_category,
         substring(trim(CASE WHEN company_status IS NULL OR company_status IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN '' ELSE company_status END, w), 1, 50) AS company_status,
         substring(trim(CASE WHEN country_of_origin IS NULL OR country_of_origin IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN '' ELSE country_of_origin END, w), 1, 100) AS country_of_origin,
         CASE WHEN incorporation_date IS NOT NULL AND incorporation_date NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND regexp_matches(incorporation_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(incorporation_date, '%d/%m/%Y') AS DATE) END AS incorporation_date,
         substring(trim(CASE WHEN sic_text_1 IS NULL OR sic_text_1 IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN '' ELSE sic_text_1 END, w), 1, 255) AS sic_code,
         CASE WHEN num_mort_charges IS NULL OR num_mort_charges IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 0 WHEN regexp_matches(num_mort_charges, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *$') THEN CAST(trunc(CAST(trim(num_mort_charges) AS DOUBLE)) AS INTEGER) END AS no_mortgages,
         CASE WHEN num_mort_outstanding IS NULL OR num_mort_outstanding IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 0 WHEN regexp_matches(num_mort_outstanding, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *$') THEN CAST(trunc(CAST(trim(num_mort_outstanding) AS DOUBLE)) AS INTEGER) END AS mortgages_outstanding,
         CASE WHEN num_mort_part_satisfied IS NULL OR num_mort_part_satisfied IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 0 WHEN regexp_matches(num_mort_part_satisfied, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *$') THEN CAST(trunc(CAST(trim(num_mort_part_satisfied) AS DOUBLE)) AS INTEGER) END AS mortgages_part_satisfied,
         CASE WHEN num_mort_satisfied IS NULL OR num_mort_satisfied IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 0 WHEN regexp_matches(num_mort_satisfied, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *$') THEN CAST(trunc(CAST(trim(num_mort_satisfied) AS DOUBLE)) AS INTEGER) END AS mortgages_satisfied,
         (NOT (num_mort_charges IS NULL OR num_mort_charges IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') OR regexp_matches(num_mort_charges, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *$')) OR NOT (num_mort_outstanding IS NULL OR num_mort_outstanding IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') OR regexp_matches(num_mort_outstanding, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *$')) OR NOT (num_mort_part_satisfied IS NULL OR num_mort_part_satisfied IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') OR regexp_matches(num_mort_part_satisfied, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *$')) OR NOT (num_mort_satisfied IS NULL OR num_mort_satisfied IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') OR regexp_matches(num_mort_satisfied, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *$'))) AS invalid_count
  FROM (SELECT DISTINCT ON (source_file, line_no) * FROM register_rows), ws0
),
loaded AS (SELECT * FROM lines),
register_companies AS (SELECT company_number, company_name, company_category, company_status, country_of_origin, incorporation_date, sic_code, no_mortgages, mortgages_outstanding, mortgages_part_satisfied, mortgages_satisfied FROM loaded),
attempts AS (
  SELECT fetch_id, company_number, fetched_at, profile_status, profile_body, history_body,
         CASE WHEN json_valid(profile_body) THEN CAST(profile_body AS JSON) END AS p,
         CASE WHEN json_valid(history_body) THEN CAST(history_body AS JSON) END AS h
  FROM (SELECT DISTINCT ON (fetch_id) * FROM profile_fetches)
), classified AS (
  SELECT *, CASE
    WHEN profile_status IS NULL THEN 'transport_failure'
    WHEN profile_status <> 200 THEN 'profile_http_status'
    WHEN p IS NULL OR (json_type(p) = 'OBJECT' AND len(json_keys(p)) <> len(list_distinct(json_keys(p)))) THEN 'profile_not_json'
    WHEN json_type(p) <> 'OBJECT' THEN 'profile_not_object'
    WHEN json_type(p, '$.company_status') = 'VARCHAR' AND length(json_extract_string(p, '$.company_status')) > 50 THEN 'status_too_long'
    WHEN history_body IS NULL THEN 'history_missing'
    WHEN h IS NULL OR (json_type(h) = 'OBJECT' AND len(json_keys(h)) <> len(list_distinct(json_keys(h)))) THEN 'history_not_json'
    WHEN json_type(h) = 'OBJECT' AND json_type(h, '$.items') IS NOT NULL AND json_type(h, '$.items') <> 'ARRAY' THEN 'items_not_array'
    WHEN json_type(h, '$.items') = 'ARRAY'
         AND len(list_filter(json_extract(h, '$.items[*]'), lambda x: json_type(x) <> 'OBJECT')) > 0 THEN 'item_not_object'
  END AS reason
  FROM attempts
), records AS (
  SELECT fetch_id, company_number, fetched_at,
         json_extract_string(p, '$.company_status') AS company_status,
         p AS profile_data,
         json_object('items', CASE WHEN json_type(h, '$.items') = 'ARRAY'
             THEN to_json(list_filter(json_extract(h, '$.items[*]'),
                  lambda x: json_extract_string(x, '$.category') IN ('change-of-name', 'address')))
             ELSE CAST('[]' AS JSON) END) AS filing_history
  FROM classified WHERE reason IS NULL
), winners AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company_number ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM records)
  WHERE rn = 1
),
live_companies AS (
  SELECT company_number, company_status, CAST(profile_data AS VARCHAR) AS profile_data,
         CAST(filing_history AS VARCHAR) AS filing_history
  FROM winners WHERE company_number IN (SELECT company_number FROM register_companies)
),
ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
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
),
agg AS (
  SELECT count(*) AS total, count_if(status_match) AS s, count_if(sic_match) AS c, count_if(name_match) AS n FROM flags
), long AS (
  SELECT 'status' AS chk, total, s AS matches FROM agg UNION ALL
  SELECT 'sic', total, c FROM agg UNION ALL
  SELECT 'name', total, n FROM agg
)
SELECT chk AS "check", CAST(total AS BIGINT) AS total, CAST(matches AS BIGINT) AS matches,
       CAST(total - matches AS BIGINT) AS mismatches,
       printf('%.1f', matches / total * 100) AS match_pct,
       printf('%.1f', (total - matches) / total * 100) AS mismatch_pct
FROM long WHERE total > 0
