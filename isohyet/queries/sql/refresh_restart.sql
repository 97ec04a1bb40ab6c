with bronze as materialized ({{refreshed_bronze}}), silver as ({{silver_of_bronze}})
select
    unnest(['landing', 'archive']) as dataset,
    (select count(*) from ({{lines}}) where finished)
        + (select count(*) from ({{response_days}}) where origin.run_landed) as row_count,
    null::date as first_date, null::date as last_date
union all select 'bronze_daily_weather', count(*), min(weather_date), max(weather_date) from bronze
union all select 'silver_daily_weather', count(*), min(weather_date), max(weather_date) from silver
union all select 'gold_weather_by_city', count(*), min(first_weather_date), max(last_weather_date) from ({{by_city}})
union all select 'gold_weather_daily_state', count(*), min(weather_date), max(weather_date) from ({{daily_state}})
