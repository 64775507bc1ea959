with errors as (
    select run_id, if(isnan(y_pred - y_true), null, y_pred - y_true) as e from golden_pairs
),
now as (select * from error_metrics),
was as (select * from run_rows)
select now.*,
    n_samples > 0 and coalesce(was.asymmetric_rmse = 0
        or (now.asymmetric_rmse - was.asymmetric_rmse) / was.asymmetric_rmse <= 0.1, false)
        as asymmetric_ok,
    n_samples > 0 and coalesce(was.rmse = 0 or (now.rmse - was.rmse) / was.rmse <= 0.1, false)
        as rmse_ok,
    n_samples > 0 and now.underprediction_rate <= coalesce(was.underprediction_rate, 0.3) + 0.1
        as rate_ok,
    asymmetric_ok and rmse_ok and rate_ok as passed
from now left join was using (run_id)
