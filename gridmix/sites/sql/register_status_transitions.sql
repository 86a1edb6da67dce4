-- uses: register_status_history
SELECT later.valid_from AS extract_date, earlier.development_status AS from_status,
    later.development_status AS to_status, count(*) AS record_count,
    coalesce(sum(later.installed_capacity_mw), 0) AS moved_mw
FROM register_status_history AS earlier
JOIN register_status_history AS later
    ON later.ref_id = earlier.ref_id AND later.valid_from = earlier.valid_to
WHERE from_status IS DISTINCT FROM to_status
GROUP BY ALL
