-- Runs of equal status within each ticket's exported rows.
WITH versions AS (
    SELECT
        id,
        row_no,
        nullif(status, '') AS status,
        row_number() OVER (PARTITION BY id ORDER BY row_no)
            - row_number() OVER (PARTITION BY id, nullif(status, '') ORDER BY row_no) AS run
    FROM ticket_export
    WHERE id <> ''
)
SELECT
    id,
    row_number() OVER (PARTITION BY id ORDER BY min(row_no)) AS run_no,
    status,
    min(row_no) AS first_row_no,
    max(row_no) AS last_row_no,
    count(*) AS row_count,
    max(row_no) = max(max(row_no)) OVER (PARTITION BY id) AS is_current
FROM versions
GROUP BY id, status, run
