-- The branch list with blanks as null, a key, a padded division and the last noted date.
-- uses: underscore_keys
SELECT
    nullif(COLUMNS(branch_list.* EXCLUDE (gosb, vsp)), ''),
    coalesce(
        branch,
        format('{:0>4}_', coalesce(gosb, 0)) || if(vsp <> 0, format('{:0>5}', vsp), 'новое')
    ) AS vsp_mod,
    coalesce(branch[:4], format('{:0>4}', coalesce(gosb, 0))) AS gosb,
    coalesce(regexp_extract_all(kun, '\d{1,2}\.\d{1,2}\.\d{2,4}')[-1], '') AS dt_kun
FROM branch_list
LEFT JOIN underscore_keys ON code = nullif(urf_code, '')
