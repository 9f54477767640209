WITH postings AS (
    SELECT *, ln(abs(amount)) AS size FROM (SELECT *, @number(cash_amt) AS amount FROM gl_feed) WHERE amount <> 0
),
history AS (
    SELECT entity_id, count(*) AS history_count, avg(size) AS usual, stddev_samp(size) AS spread
    FROM postings
    WHERE loaded_at < DATE '2024-04-01'
    GROUP BY entity_id
    HAVING count(*) >= 20 AND count(DISTINCT abs(amount)) > 1
)
SELECT gl_id, entity_id, amount, history_count, (size - usual) / spread AS score, score > 3 AS is_unusual
FROM postings JOIN history USING (entity_id)
WHERE loaded_at >= DATE '2024-04-01'
