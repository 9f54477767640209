WITH @confirmed
SELECT row_id AS gl_id, account, currency, amount, loaded_at + INTERVAL 72 HOURS AS due_at
FROM items
WHERE side = 'NOSTRO_GL' AND row_id NOT IN (SELECT gl_id FROM confirmed)
    AND due_at < (SELECT max(loaded_at) FROM gl_feed) AND due_at < (SELECT max(loaded_at) FROM swift_feed)
