-- The exact total and mean, to two decimals, for each grain and measure of a relation named measured.
select
    grain, measure,
    coalesce(non_finite, sign(millionths) * ((2 * abs(millionths) + 10000) // 20000) / 100) as total,
    coalesce(non_finite, sign(millionths) * ((2 * abs(millionths) + 10000 * n) // (20000 * n)) / 100) as mean
from (
    select
        grain, measure, count(*) as n,
        sum(value) filter (not isfinite(value)) as non_finite,
        sum(try_cast(round(value * 1e6) as hugeint)) as millionths
    from (unpivot measured on columns(* exclude (grain)) into name measure value value)
    group by all
)
