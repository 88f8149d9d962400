WITH points (grain, factor, x, y) AS (
    SELECT 'state', 'pop', total_pop, avg_bikes FROM state_summary
    UNION ALL SELECT 'state', 'weather', avg_weather, avg_bikes FROM state_summary
    UNION ALL SELECT 'city', 'pop', pop, bikes FROM city_facts
    UNION ALL SELECT 'city', 'weather', weather, bikes FROM city_facts
)
SELECT
    grain,
    factor,
    count(x + y) AS points,
    CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN corr(y, x) END AS correlation,
    CASE WHEN regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope,
    CASE WHEN regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM points
GROUP BY grain, factor
