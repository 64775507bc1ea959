with errors as (select model_version, unnest([horizon, 0]) as horizon, e from forecast_pairs)
select * from error_metrics
