-- Open branches and their minutes of service, per division and day.
WITH
    spans AS (
        SELECT text, regexp_split_to_array(text, '[:-]')::INTEGER[] AS p
        FROM (SELECT DISTINCT unnest([worktime, dinner_time]) AS text FROM opening_hours)
        WHERE text SIMILAR TO '\d\d?:[0-5]\d-\d\d?:[0-5]\d'
    ),
    lengths AS (
        SELECT text, closes - opens + if(closes < opens, 1440, 0) AS span
        FROM (SELECT text, p[1] * 60 + p[2] AS opens, p[3] * 60 + p[4] AS closes FROM spans)
        WHERE opens <= 1440 AND closes <= 1440
    ),
    branches AS (
        SELECT
            gosb,
            vsp,
            dt,
            bool_or(worktime <> '') AS is_open,
            max(shift.span - least(shift.span, coalesce(pause.span, 0))) AS longest
        FROM opening_hours
        LEFT JOIN lengths AS shift ON shift.text = worktime
        LEFT JOIN lengths AS pause ON pause.text = dinner_time
        WHERE gosb IS NOT NULL AND vsp IS NOT NULL AND dt IS NOT NULL
        GROUP BY ALL
    )
SELECT
    gosb,
    dt,
    count(*) AS listed,
    count(*) FILTER (is_open) AS open_branches,
    count(*) FILTER (is_open AND longest IS NULL) AS unreadable,
    coalesce(sum(longest), 0)::BIGINT AS open_minutes
FROM branches
GROUP BY ALL
