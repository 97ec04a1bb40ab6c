with recursive
heavy as (
    select
        {start_date: weather_date, cell_row: floor(2 * latitude)::int, cell_column: floor(2 * longitude)::int} as cell,
        weather_date, location_id, precipitation_sum
    from ({{finite_silver}})
    where precipitation_sum >= 20 and abs(latitude) <= 90 and abs(longitude) <= 180
),
cells as materialized (select distinct cell, unnest(cell) from heavy),
touching as materialized (
    select a.cell, b.cell as other from cells a join cells b using (start_date)
    where abs(a.cell_row - b.cell_row) <= 1 and abs(a.cell_column - b.cell_column) <= 1
    union all
    select a.cell, b.cell from cells a join cells b using (cell_row, cell_column)
    where abs(a.start_date - b.start_date) = 1
),
reached as (
    select cell, cell as origin from cells
    union
    select other, origin from reached join touching using (cell) where origin < other
)
select
    storm.start_date, storm.cell_row, storm.cell_column, max(weather_date) as end_date,
    count(distinct cell) as cell_days,
    count(*) as readings, count(distinct location_id) as locations, max(precipitation_sum) as peak_mm
from heavy join (select cell, min(origin) as storm from reached group by all) using (cell)
group by storm
