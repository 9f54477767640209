verdicts AS (
    SELECT * FROM match_reviews
    WHERE accepted IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY gl_id, swift_id ORDER BY reviewed_at DESC, review_id DESC) = 1
)
