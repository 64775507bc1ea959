with counts as (
    select model_version, state, y_pred, count(y_pred) as n
    from forecast_rows where forecast_date >= date '2024-06-01' group by all
)
select model_version, state, sum(n)::bigint as total_predictions, count(y_pred) as unique_values,
    first(y_pred order by n desc, y_pred) as most_common_value, max(n) as most_common_count,
    if(total_predictions = 0, 1, most_common_count / total_predictions) as identical_fraction,
    identical_fraction < 0.5 as passed
from counts
group by model_version, state
