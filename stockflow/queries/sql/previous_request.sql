-- Each request's latest predecessor in its branch or department within 14 days.
SELECT DISTINCT ON (own.id)
    own.id,
    other.id AS prev_id,
    other.dttm AS prev_dttm,
    (own.dttm::DATE - other.dttm::DATE)::INTEGER AS days_since,
    CASE
        WHEN other.vsp = own.vsp AND other.dep_id = own.dep_id THEN 'both'
        WHEN other.vsp = own.vsp THEN 'branch'
        WHEN other.dep_id = own.dep_id THEN 'department'
    END AS matched_on
FROM stored_requests AS own
LEFT JOIN stored_requests AS other
    ON (other.vsp = own.vsp OR other.dep_id = own.dep_id)
    AND other.dttm BETWEEN own.dttm::DATE - 14 AND own.dttm
    AND (other.dttm < own.dttm OR other.id < own.id)
ORDER BY other.dttm DESC, other.id DESC
