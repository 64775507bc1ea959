select forecast_rows.*, occupancy as y_true, y_pred - occupancy as e
from forecast_rows
join reported_occupancy on reported_occupancy.state = forecast_rows.state and date = target_date
where y_pred is not null and occupancy is not null
