with baseline as (select feature as source, value from daily_values where is_baseline),
observed as (select feature as source, value from daily_values where not is_baseline)
select source as feature, n_baseline, n_current, ks_statistic,
    if(z < 0.2, 1, least(1, greatest(0, 2 * list_sum(
        list_transform(range(1, 101), lambda k: pow(-1, k - 1) * exp(-2 * k * k * z * z))))))
        as ks_p_value,
    ks_p_value < 0.05 as drift_detected
from drift_distance
