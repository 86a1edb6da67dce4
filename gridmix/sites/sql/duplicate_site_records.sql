-- uses: running_sites
SELECT ref_id, name_key, min(ref_id) OVER same AS kept_ref_id, count(*) OVER same AS group_size,
    if(ref_id = kept_ref_id, 0, installed_capacity_mw) AS double_counted_mw
FROM (SELECT *, lower(trim(site_name, ' ' || chr(160))) AS name_key FROM running_sites)
WHERE name_key <> ''
WINDOW same AS (PARTITION BY x_coordinate, y_coordinate, name_key)
QUALIFY group_size > 1
