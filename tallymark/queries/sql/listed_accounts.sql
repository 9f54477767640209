WITH @directed_items
SELECT DISTINCT account FROM directed_items WHERE account IS NOT NULL
