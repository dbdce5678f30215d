-- One wide row per station and day, from the latest fetch that reports the day's maximum air temperature.
WITH fetches AS (
    SELECT station_id, fetched_at, obs_date,
        map(list([parameter, statistic]), list(mean_value)) AS value,
        list([parameter, statistic]) AS codes,
        bool_or(parameter = 'P') AS has_rain,
        avg(mean_value) FILTER (parameter = 'P') AS any_rain
    FROM $mean_readings
    GROUP BY ALL
)
SELECT station_id, obs_date,
    value[['T', 'Max']] AS temp_max,
    value[['T', 'Med']] AS temp_mean,
    value[['T', 'Min']] AS temp_min,
    value[['TS', 'Max']] AS soil_max,
    if(list_contains(codes, ['TS', 'Max']), value[['TS', 'Med']], NULL) AS soil_mean,
    if(list_contains(codes, ['TS', 'Max']), value[['TS', 'Min']], NULL) AS soil_min,
    value[['Hr', 'Max']] AS rh_max,
    value[['Hr', 'Med']] AS rh_mean,
    if(list_has_any(codes, [['Hr', 'Max'], ['Hr', 'Med']]), value[['Hr', 'Min']], NULL) AS rh_min,
    if(list_contains(codes, ['P', 'Ac']), value[['P', 'Ac']], any_rain) AS rain,
    if(has_rain, value[['Rg', 'Ac']], NULL) AS radiation,
    value[['VV', 'Max']] AS wind_max,
    if(list_contains(codes, ['VV', 'Max']), value[['VV', 'Med']], NULL) AS wind_mean,
    fetched_at
FROM fetches
WHERE list_contains(codes, ['T', 'Max'])
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY station_id, obs_date)
