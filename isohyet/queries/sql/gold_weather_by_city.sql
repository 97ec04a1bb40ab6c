with silver as ({{silver}})
from ({{by_city}})
