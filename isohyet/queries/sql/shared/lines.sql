-- The non-blank lines, with the JSON object that each holds, if it is one.
select
    *, ends_with(file_name, '.jsonl') as finished,
    case when json_valid(line_text) and regexp_matches(line_text, '^\s*\{') then line_text::json end as object
from landing_lines
where regexp_matches(line_text, '\S')
