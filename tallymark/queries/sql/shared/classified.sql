(
    SELECT *, matching_status = 'MATCHED' AS is_matched, matching_status = 'UNMATCHED' AS is_unmatched,
        matching_status = 'Reversal' AS is_reversal
    FROM consolidated_ledger
)
