-- However the responses are split into deliveries, the table ends up holding the observations.
-- uses: observations
SELECT * FROM observations
