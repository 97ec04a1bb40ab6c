-- The ten checks over relations named bronze, silver, cities and state_days.
select *, failures = 0 as passed
from (values
    ('bronze_daily_weather', 'weather_date', 'not_null', (select count(*) - count(weather_date) from bronze)),
    ('bronze_daily_weather', 'location_id', 'not_null', (select count(*) - count(location_id) from bronze)),
    ('bronze_daily_weather', 'batch_id', 'not_null', (select count(*) - count(batch_id) from bronze)),
    ('silver_daily_weather', 'weather_date', 'not_null', (select count(*) - count(weather_date) from silver)),
    ('silver_daily_weather', 'location_id', 'not_null', (select count(*) - count(location_id) from silver)),
    ('silver_daily_weather', 'precipitation_class', 'accepted_values', (
        select count(distinct precipitation_class) from silver
        where precipitation_class not in ('dry', 'light_rain', 'moderate_rain', 'heavy_rain'))),
    ('gold_weather_by_city', 'location_id', 'not_null', (select count(*) - count(location_id) from cities)),
    ('gold_weather_by_city', 'location_id', 'unique', (
        select count(location_id) from (select location_id from cities group by all having count(*) > 1))),
    ('gold_weather_daily_state', 'weather_date', 'not_null', (select count(*) - count(weather_date) from state_days)),
    ('gold_weather_daily_state', 'state', 'not_null', (select count(*) - count(state) from state_days))
) checks (table_name, column_name, check_name, failures)
