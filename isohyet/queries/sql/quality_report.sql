with bronze as (from weather_readings), silver as ({{silver_of_bronze}}),
cities as ({{by_city}}), state_days as ({{daily_state}})
{{checks}}
