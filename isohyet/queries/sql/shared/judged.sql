-- Every response with its status and its daily object.
with
bodies as (
    select
        *, case when json_valid(response_body) and regexp_matches(response_body, '^\s*\{')
            then response_body::json end as body,
        nullif(body -> 'daily', 'null') as daily
    from api_responses
),
arrays as (
    select
        response_id, min(json_array_length(value)) as shortest, max(json_array_length(value))::int as longest,
        bool_and(type = 'ARRAY' and list_has_all(
            if(key = 'time', ['NULL', 'VARCHAR'], ['NULL', 'DOUBLE', 'BIGINT', 'UBIGINT']),
            json_type(value, '$[*]'))) as well_typed
    from bodies, json_each(daily)
    group by all
)
select
    *,
    case
        when http_status is null then 'no_answer'
        when http_status >= 400 then 'http_error'
        when body is null or json_type(daily) <> 'OBJECT' or not well_typed then 'malformed'
        when shortest < longest then 'ragged'
        when coalesce(longest, 0) = 0 then 'empty'
        else 'ok'
    end as status
from bodies left join arrays using (response_id)
