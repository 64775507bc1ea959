-- The decile bins of the caller's baseline(source, value), filled with each group of its
-- observed(source, grp, value).
with edges as (
    select distinct source, round(edge, 9) as low
    from (
        select source,
            unnest(quantile_cont(value, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]))
                as edge
        from baseline group by source
    )
), bins as (
    select source, low, lead(low) over ascending as high,
        row_number() over ascending - 1 as bin_no,
        count(*) over (partition by source) - 1 as n_bins
    from edges
    window ascending as (partition by source order by low)
    qualify high is not null and n_bins >= 2
), sides as (
    select source, grp, value, false as is_baseline from observed
    union all by name
    select source, value, true as is_baseline from baseline
), counts as (
    select source, grp, is_baseline, bin_no, low, high,
        count(*) filter (value >= low - 1e-9
            and if(bin_no = n_bins - 1, value <= high + 1e-9, value < high - 1e-9)) as n,
        (n + 1e-6) / (count(value) + 1e-6 * n_bins) as share
    from bins join sides using (source)
    group by source, grp, is_baseline, bin_no, low, high, n_bins
)
select source, c.grp, bin_no, b.low, b.high, b.n as baseline_count, c.n as current_count,
    b.share as baseline_share, c.share as current_share,
    (c.share - b.share) * ln(c.share / b.share) as psi_term
from counts b join counts c using (source, bin_no)
where b.is_baseline and not c.is_baseline
