select model_version, state, target_date, forecast_date, horizon, written_at,
    greatest(y_pred, 0) as y_pred, forecast_rows.y_pred < 0 as clamped
from forecast_rows
where forecast_rows.y_pred is not null
qualify row_number() over (partition by model_version, state, target_date
    order by forecast_date desc, written_at desc, forecast_rows.y_pred desc) = 1
