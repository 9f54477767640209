summarized AS (
    SELECT gl_number, side, @measure(matched), @measure(unmatched), @debits(matched), @debits(unmatched),
        @credits(matched), @credits(unmatched), @measure(reversal), @debits(reversal), @credits(reversal),
        @measure(carry_forward_matched), @measure(carry_forward_unmatched)
    FROM (
        SELECT g.gl_number, g.side, dc_amount, total_debit, total_credit,
            i.side = g.side AND matching_status = 'MATCHED' AND carry_forward = 'N' AS is_matched,
            i.side = g.side AND matching_status = 'UNMATCHED' AND carry_forward = 'N' AS is_unmatched,
            i.side = g.side AND matching_status = 'MATCHED' AND carry_forward = 'Y' AS is_carry_forward_matched,
            i.side = g.side AND matching_status = 'UNMATCHED' AND carry_forward = 'Y' AS is_carry_forward_unmatched,
            i.side = g.opposite AND matching_status = 'Reversal' AS is_reversal
        FROM (SELECT DISTINCT gl_number, sides.side, opposite FROM $1, @sides) g
        LEFT JOIN $1 i ON i.gl_number = g.gl_number
    )
    GROUP BY ALL
)
