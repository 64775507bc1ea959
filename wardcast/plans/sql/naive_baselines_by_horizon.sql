with weeks as (
    select list(staffed_adult_icu_bed_occupancy) over (partition by state order by place
        rows between current row and 7 following) as week
    from history_rows
), errors as (
    select baseline, horizon::int as horizon, week[known] - week[horizon + 1] as e
    from weeks, range(1, 8) horizons (horizon),
        (values ('persistence', 1), ('proxy', 2)) baselines (baseline, known)
    where list_count(week) = 8
)
select * from error_metrics
