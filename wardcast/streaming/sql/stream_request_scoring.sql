select request_id, horizon, received_at, greatest(raw, 0) as y_pred, flag
from request_scores
where status = 'ok'
