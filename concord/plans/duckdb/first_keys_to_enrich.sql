-- The 20 smallest register keys.
SELECT company_number FROM register_companies ORDER BY company_number LIMIT 20
