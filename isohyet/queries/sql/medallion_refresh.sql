with bronze as materialized ({{refreshed_bronze}}), silver as ({{silver_of_bronze}}),
cities as ({{by_city}}), state_days as ({{daily_state}})
select *, (select count(*) from ({{checks}}) where not passed) as failed_checks from cities
