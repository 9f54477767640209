WITH @directed_items
SELECT * EXCLUDE (account_name, name_key) FROM directed_items
