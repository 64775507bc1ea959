-- The exact KS distance of each source with values in both baseline and observed.
with sides as (
    select source, value, 1 as b, 0 as c from baseline
    union all
    select source, value, 0, 1 from observed
), steps as (
    select source, sum(b) over upto as b_upto, sum(c) over upto as c_upto,
        sum(b) over whole::bigint as n_baseline, sum(c) over whole::bigint as n_current
    from sides
    where value is not null
    window whole as (partition by source), upto as (partition by source order by value)
)
select source, n_baseline, n_current,
    max(abs(b_upto / n_baseline - c_upto / n_current)) as ks_statistic,
    ks_statistic * sqrt(n_baseline * n_current / (n_baseline + n_current)) as z
from steps
where n_baseline > 0 and n_current > 0
group by source, n_baseline, n_current
