with silver as ({{merged_silver}})
from ({{by_city}})
