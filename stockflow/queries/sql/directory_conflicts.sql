-- One row per key and disagreement between the branch list and master data.
-- uses: keyed_branch_list, master_addresses
WITH
    counts AS (
        SELECT vsp_mod, coalesce(listed.n, 0) AS list_rows, coalesce(official.n, 0) AS master_rows
        FROM (SELECT vsp_mod, count(*) AS n FROM keyed_branch_list GROUP BY ALL) AS listed
        FULL JOIN (SELECT vsp_mod, count(*) AS n FROM master_addresses GROUP BY ALL) AS official
            USING (vsp_mod)
    ),
    pairs AS (
        SELECT vsp_mod, listed, official
        FROM keyed_branch_list AS listed JOIN master_addresses AS official USING (vsp_mod)
    ),
    issues (vsp_mod, issue) AS (
        SELECT vsp_mod, 'not_in_master' FROM counts WHERE master_rows = 0
        UNION SELECT vsp_mod, 'not_in_list' FROM counts WHERE list_rows = 0
        UNION SELECT vsp_mod, 'repeated_in_list' FROM counts WHERE list_rows > 1
        UNION SELECT vsp_mod, 'repeated_in_master' FROM counts WHERE master_rows > 1
        UNION SELECT vsp_mod, 'subj_rf' FROM pairs
            WHERE lower(listed.subj_rf) <> lower(official.subj_rf)
        UNION SELECT vsp_mod, 'city' FROM pairs
            WHERE lower(listed.city) <> lower(official.city)
        UNION SELECT vsp_mod, 'ul_address' FROM pairs
            WHERE lower(listed.ul_address) <> lower(official.ul_address)
    )
FROM issues JOIN counts USING (vsp_mod)
