-- Every document with the largest id and the number of the texts that differ only in the case of A-Z.
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY folded ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(folded) AS text_sha256
FROM (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS folded
    FROM documents
)
WINDOW same AS (PARTITION BY folded)
