-- The row of a relation named shown that lends each release its title and date.
SELECT release_id, title, release_date FROM shown
QUALIFY row_number() OVER (PARTITION BY release_id ORDER BY release_date IS NULL, doc_id DESC) = 1
