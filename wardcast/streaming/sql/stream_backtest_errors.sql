with errors as (
    select model_version, target_date, y_pred - staffed_adult_icu_bed_occupancy as e
    from forecast_rows
    join newest_feed_rows on newest_feed_rows.state = forecast_rows.state and date = target_date
    where e is not null
)
select * from error_metrics
