nullif(nullif($1, ''), 'NONREF')
