with edges as (
    select distinct model_version, unnest(quantile_cont(y_true, [0, 0.25, 0.5, 0.75, 1])) as low
    from forecast_pairs group by model_version
), bins as (
    select model_version, (row_number() over ascending - 1)::int as bin_no, low,
        lead(low) over ascending as high
    from edges
    window ascending as (partition by model_version order by low)
), errors as (
    select bins.*, e from bins join forecast_pairs using (model_version)
    where low <= y_true and y_true < high
)
select * from error_metrics where n_samples >= 5
