select
    state, country,
    count(*) filter (precipitation_class = 'dry') as dry_days,
    count(*) filter (precipitation_class = 'light_rain') as light_days,
    count(*) filter (precipitation_class = 'moderate_rain') as moderate_days,
    count(*) filter (precipitation_sum >= 20 and not isnan(precipitation_sum)) as heavy_days,
    count(*) filter (precipitation_sum is null or isnan(precipitation_sum)) as missing_days,
    missing_days / nullif(missing_days + heavy_days, 0) as false_heavy_share
from ({{silver}})
group by state, country
