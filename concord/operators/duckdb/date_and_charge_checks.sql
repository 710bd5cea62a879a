-- Incorporation date and charges of each pair, as the register and the live profile have them.
WITH pairs AS (
  SELECT r.company_number, r.incorporation_date, r.no_mortgages,
         CASE WHEN json_valid(l.profile_data) THEN CAST(l.profile_data AS JSON) END AS profile
  FROM register_companies AS r JOIN live_companies AS l USING (company_number)
), compared AS (
  SELECT 'incorporation_date' AS "check", company_number,
         strftime(incorporation_date, '%Y-%m-%d') AS value_csv, json_extract_string(profile, '$.date_of_creation') AS value_api
  FROM pairs
  UNION ALL
  SELECT 'charges', company_number,
         CASE WHEN no_mortgages > 0 THEN 'true' ELSE 'false' END, json_extract_string(profile, '$.has_charges')
  FROM pairs
)
SELECT *, coalesce(value_csv = value_api, false) AS is_match FROM compared
