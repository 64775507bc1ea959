select * exclude (metrics, naive_asymmetric_rmse),
    if(isnan(naive_asymmetric_rmse), null, naive_asymmetric_rmse) as naive,
    if(isnan(metrics.asymmetric_rmse), null, metrics.asymmetric_rmse) as asymmetric_rmse,
    if(isnan(metrics.rmse), null, metrics.rmse) as rmse,
    if(isnan(metrics.mae), null, metrics.mae) as mae,
    if(isnan(metrics.underprediction_rate), null, metrics.underprediction_rate)
        as underprediction_rate
from training_runs
