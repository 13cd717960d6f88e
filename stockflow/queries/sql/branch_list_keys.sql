-- Each listed branch's key, division and last noted date.
-- uses: keyed_branch_list
SELECT urf_code, vsp_mod, gosb, kun, dt_kun FROM keyed_branch_list
