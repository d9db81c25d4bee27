SELECT * EXCLUDE (extra_keys)
FROM {{page_records}}
