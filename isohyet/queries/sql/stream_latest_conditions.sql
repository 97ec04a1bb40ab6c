from ({{silver}}) qualify weather_date = max(weather_date) over (partition by location_id)
