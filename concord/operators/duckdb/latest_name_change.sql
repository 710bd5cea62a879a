-- Latest change-of-name filing per live company.
WITH live AS (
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
)
SELECT l.company_number, CAST(c.pos AS INTEGER) AS change_position, c.change_date AS last_name_change_date,
       c.new_name AS new_name_from_api
FROM live l LEFT JOIN latest c ON c.company_number = l.company_number
