with wanted as (
    select measure || suffix as name
    from (values ('staffed_adult_icu_bed_occupancy'), ('inpatient_beds_used')) measures (measure),
        (values ('_lag_1'), ('_lag_7'), ('_lag_14'),
            ('_rolling_mean_7'), ('_rolling_mean_14'), ('_rolling_mean_30')) suffixes (suffix)
    union all
    select unnest(['day_of_week', 'month'])
), rounded as (select name as source, 0 as grp, date, round(value, 6) as value from named_features),
baseline as (select source, value from rounded where date < date '2024-06-01'),
observed as (select source, grp, value from rounded where date >= date '2024-06-01')
select source as feature, psi, ks_statistic
from drift_index join drift_distance using (source)
