-- Both kinds of weather response, with the metrics that each must have.
SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS payload
FROM (
    SELECT *, 'history' AS feed,
        ['airTemperature', 'pressure', 'windSpeed', 'windDirection'] AS metrics
    FROM weather_responses
    UNION ALL
    SELECT *, 'forecast',
        ['airTemperature', 'pressure', 'windSpeed', 'windDirection', 'currentSpeed',
        'currentDirection', 'waveDirection', 'waveHeight', 'wavePeriod']
    FROM forecast_responses
)
