select * from forecast_rows
where y_pred is not null
qualify row_number() over (partition by model_version, state, forecast_date, target_date
    order by written_at desc, y_pred desc) = 1
