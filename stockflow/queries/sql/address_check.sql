-- Whether each legal address names its town and house.
SELECT
    vsp_code, ul_address, city, house,
    CASE
        WHEN coalesce(ul_address, '') = '' OR coalesce(city, '') = '' THEN 'Совпадает'
        WHEN contains(
            lower(ul_address), regexp_replace(lower(city), '^(г|д|с|пгт|п|м|р\.п|х)[. ]{0,2}', '')
        ) AND contains(lower(ul_address)[8:], regexp_replace(coalesce(house, ''), '\D', '', 'g'))
            THEN 'Совпадает'
        ELSE 'Не совпадает'
    END AS adr_equal
FROM branch_master
