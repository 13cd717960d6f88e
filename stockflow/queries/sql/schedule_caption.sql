-- The period of the opening hours in words.
WITH worded AS (
    SELECT DISTINCT
        dt,
        strftime(dt, '%d ') || [
            'января', 'февраля', 'марта', 'апреля', 'мая', 'июня',
            'июля', 'августа', 'сентября', 'октября', 'ноября', 'декабря'
        ][month(dt)] || ' ' || year(dt) || 'г.' AS words
    FROM opening_hours
)
SELECT
    min(dt) AS first_dt,
    max(dt) AS last_dt,
    if(min(dt) = max(dt), '', 'С ' || arg_min(words, dt) || ' по ') || arg_max(words, dt) AS caption
FROM worded
