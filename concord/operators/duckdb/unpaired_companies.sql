-- Keys in only one of the two stored tables.
SELECT company_number, 'register_only' AS side FROM register_companies
WHERE company_number NOT IN (SELECT company_number FROM live_companies)
UNION ALL
SELECT company_number, 'live_only' AS side FROM live_companies
WHERE company_number NOT IN (SELECT company_number FROM register_companies)
