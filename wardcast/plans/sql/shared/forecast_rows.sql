select * replace (if(isnan(y_pred), null, y_pred) as y_pred) from forecasts
