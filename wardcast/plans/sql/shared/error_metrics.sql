-- The metrics of the caller's errors(..., e), for each combination of its other columns.
select columns(* exclude (e)), count(e) as n_samples,
    sqrt(avg(if(e < 0, 3, 1) * e * e)) as asymmetric_rmse,
    sqrt(avg(e * e)) as rmse,
    avg(abs(e)) as mae,
    avg((e < 0)::int) as underprediction_rate
from errors
group by all
