-- Every name and address filing that the live table holds or an accepted attempt brought.
WITH attempts AS (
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
), histories AS (
  SELECT company_number, fetched_at, fetch_id, h FROM classified WHERE reason IS NULL
  UNION ALL
  SELECT company_number, NULL, NULL, CASE WHEN json_valid(filing_history) THEN CAST(filing_history AS JSON) END FROM live_companies
), items AS (
  SELECT company_number, fetched_at, fetch_id, json_extract(h, '$.items[*]') AS found FROM histories WHERE json_type(h, '$.items') = 'ARRAY'
), held AS (
  SELECT company_number, fetched_at, fetch_id, unnest(found) AS filing, generate_subscripts(found, 1) AS position FROM items
), named AS (
  SELECT *, json_extract_string(filing, '$.transaction_id') AS transaction_id FROM held
  WHERE json_extract_string(filing, '$.category') IN ('change-of-name', 'address')
), ranked AS (
  SELECT *, CASE WHEN transaction_id IS NULL THEN CAST(filing AS VARCHAR) END AS same FROM named
)
SELECT company_number, transaction_id,
       first(filing ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC NULLS LAST, position) AS filing,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM ranked GROUP BY company_number, transaction_id, same
