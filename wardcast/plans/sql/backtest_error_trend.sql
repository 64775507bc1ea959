with days as (select distinct model_version, target_date as day from forecast_pairs),
errors as (
    select model_version, day, span, e
    from days join forecast_pairs using (model_version)
    join (values (1), (7)) spans (span) on day - target_date between 0 and span - 1
), scores as (select * from error_metrics)
select model_version, day as target_date, d.n_samples, d.asymmetric_rmse, d.underprediction_rate,
    w.n_samples as n_samples_7d, w.asymmetric_rmse as asymmetric_rmse_7d,
    w.underprediction_rate as underprediction_rate_7d,
    w.underprediction_rate > 0.3 as guardrail_breached
from scores d join scores w using (model_version, day)
where d.span = 1 and w.span = 7
