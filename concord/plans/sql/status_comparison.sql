-- Rows the status check compares: register status against live status, per paired company.
SELECT r.company_number AS company_number,
       r.company_status AS status_csv,
       l.company_status AS status_api
FROM {register_companies} AS r
JOIN {live_companies} AS l ON r.company_number = l.company_number
