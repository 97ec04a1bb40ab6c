with silver as ({{merged_silver}}), touched as (select weather_date from ({{landed}}) where location_id is not null)
select *, coalesce(weather_date in (from touched), false) as refreshed from ({{daily_state}})
