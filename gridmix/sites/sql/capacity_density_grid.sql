-- uses: running_sites
WITH squares AS (
    SELECT floor(x_coordinate / 10000)::BIGINT AS cell_x,
        floor(y_coordinate / 10000)::BIGINT AS cell_y,
        count(*) AS site_count, sum(installed_capacity_mw) AS capacity_mw,
        first(ref_id ORDER BY installed_capacity_mw DESC, ref_id) AS largest_ref_id
    FROM running_sites
    GROUP BY cell_x, cell_y
)
SELECT own.*, sum(near.capacity_mw) AS neighbourhood_mw
FROM squares AS own
JOIN squares AS near ON near.cell_x BETWEEN own.cell_x - 1 AND own.cell_x + 1
    AND near.cell_y BETWEEN own.cell_y - 1 AND own.cell_y + 1
GROUP BY ALL
