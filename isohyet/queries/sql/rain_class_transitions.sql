with
days as (from ({{silver}}) where isfinite(precipitation_sum)),
counted as (
    select
        later.state, later.country, earlier.precipitation_class as from_class, later.precipitation_class as to_class,
        count(*) as transitions
    from days later join days earlier
        on earlier.location_id = later.location_id and earlier.weather_date = later.weather_date - 1
    group by all
)
select *, transitions / sum(transitions) over (partition by state, country, from_class) as probability from counted
