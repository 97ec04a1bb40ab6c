with silver as ({{silver}})
select rank() over (order by avg_temperature_celsius desc nulls last) as report_rank, *
from ({{by_city}})
order by report_rank
