directed_items AS (
    SELECT 'NOSTRO_GL' AS side, item_id, gl_number AS account, settle_date AS value_date, currency, drcr_ind AS dr_cr,
        @number(dc_amount) AS amount, gl_name AS account_name, entity_id AS name_key
    FROM gl_open_items
    UNION ALL
    SELECT 'NOSTRO_SWIFT', item_id, gl_number, value_date, currency, drcr_ind, @number(dc_amount), gl_name, account_number
    FROM swift_open_items
)
