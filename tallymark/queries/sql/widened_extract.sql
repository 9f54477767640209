SELECT *, CAST(NULL AS varchar) AS account_currency, CAST(NULL AS varchar) AS swift_code,
    CAST(NULL AS varchar) AS country, CAST(NULL AS varchar) AS dr_cr, CAST(NULL AS decimal(28, 4)) AS dc_amount
FROM gl_extract
