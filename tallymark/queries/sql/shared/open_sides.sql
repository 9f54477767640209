@labelled,
open_postings AS MATERIALIZED (SELECT * FROM labelled WHERE is_open AND side = 'NOSTRO_GL'),
open_lines AS MATERIALIZED (SELECT * FROM labelled WHERE is_open AND side = 'NOSTRO_SWIFT')
