with requests as (
    select request_id, status, missing, list(if(raw < 0, 0, raw) order by horizon) as y,
        bool_or(raw < 0) as any_negative,
        if(status = 'ok', count(*) filter (flag = 'exceeds_2x_training_max') > 0, null)
            as any_excessive
    from request_scores
    group by request_id, status, missing
)
select request_id, status, missing, y[1] as y_pred_1, y[2] as y_pred_2, y[3] as y_pred_3,
    y[4] as y_pred_4, y[5] as y_pred_5, y[6] as y_pred_6, y[7] as y_pred_7,
    any_negative, any_excessive
from requests
