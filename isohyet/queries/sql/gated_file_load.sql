with
lines as (select *, line_id in (select line_id from ({{failures}})) as unsound from ({{lines}})),
files as (
    select
        file_name, arrivals.landed_at, count(line_id) as line_count, count(*) filter (unsound) as unsound_lines,
        count(*) filter (
            not unsound and (object ->> 'time') || (object ->> 'location_id') || (object ->> '_batch_id') is null
        ) as null_key_lines,
        list(line_text order by line_text) as content
    from (select file_name, min(landed_at) as landed_at from landing_lines group by all) arrivals
    left join lines using (file_name)
    group by all
),
judged as (
    select
        file_name,
        case
            when not ends_with(file_name, '.jsonl') then 'ignored'
            when unsound_lines + null_key_lines > 0 then 'rejected'
            when exists (
                from files earlier
                where ends_with(earlier.file_name, '.jsonl') and earlier.content = files.content
                    and (earlier.landed_at, earlier.file_name) < (files.landed_at, files.file_name)
            ) then 'duplicate'
            else 'loaded'
        end as status,
        line_count, unsound_lines, null_key_lines
    from files
)
select *, if(status = 'loaded', line_count, 0) as loaded_rows from judged
