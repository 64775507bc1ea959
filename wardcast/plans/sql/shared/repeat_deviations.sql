with figures as (
    select run_id, previous_run_id, metric, value from run_rows
    unpivot (value for metric in (asymmetric_rmse, rmse, mae, underprediction_rate))
)
select c.run_id, c.metric, c.previous_run_id, p.value as previous_value, c.value as current_value,
    case when p.value <> 0 then abs(c.value - p.value) / abs(p.value)
        when c.value = 0 then 0 else 'inf'::double end as relative_diff
from figures c join figures p on p.run_id = c.previous_run_id and p.metric = c.metric
