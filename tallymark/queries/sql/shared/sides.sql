(VALUES ('NOSTRO_GL', 'NOSTRO_SWIFT'), ('NOSTRO_SWIFT', 'NOSTRO_GL')) AS sides (side, opposite)
