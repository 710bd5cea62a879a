-- Status cross-tabulation with the match flag.
WITH status_rows AS (
  SELECT r.company_number, r.company_status AS status_csv, l.company_status AS status_api,
         coalesce(lower(r.company_status) = lower(l.company_status), false) AS is_match
  FROM register_companies r JOIN live_companies l ON r.company_number = l.company_number
)
SELECT status_csv, status_api, is_match, CAST(count(*) AS BIGINT) AS count FROM status_rows GROUP BY status_csv, status_api, is_match
