with errors as (
    select model_version, unnest(['state', 'day_of_week', 'quarter']) as dimension,
        unnest([state, (isodow(target_date) - 1)::varchar, quarter(target_date)::varchar])
            as slice_value,
        e
    from forecast_pairs
)
select * from error_metrics where n_samples >= 5
