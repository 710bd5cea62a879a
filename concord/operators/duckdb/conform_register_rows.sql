-- Typed, cleaned columns per distinct raw register line.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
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
  FROM (SELECT DISTINCT ON (source_file, line_no) * FROM register_rows), ws
)
SELECT source_file, line_no, company_number, company_name, company_category, company_status, country_of_origin, incorporation_date, sic_code, no_mortgages, mortgages_outstanding, mortgages_part_satisfied, mortgages_satisfied FROM lines
