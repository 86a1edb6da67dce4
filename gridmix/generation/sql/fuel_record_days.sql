-- uses: current_readings
SELECT fuel_name,
    (row_number() OVER (PARTITION BY fuel_name ORDER BY generation DESC, start_time))::INT
        AS record_rank,
    start_time, generation
FROM (
    SELECT * FROM current_readings
    QUALIFY row_number() OVER (
        PARTITION BY fuel_name, start_time::DATE ORDER BY generation DESC, start_time
    ) = 1
)
QUALIFY record_rank <= 10
