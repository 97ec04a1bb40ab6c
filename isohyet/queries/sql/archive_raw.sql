select
    'raw/weather/' || file_name as archive_key, file_name,
    count(*) as line_count, sum(strlen(line_text) + 1)::bigint as byte_count
from landing_lines
where ends_with(file_name, '.jsonl')
group by file_name
