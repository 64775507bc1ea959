with filled as (
    select row_id, state, date,
        coalesce(columns(* exclude (row_id, state, date, place, n_places)),
            median(columns(* exclude (row_id, state, date, place, n_places)))
                over (partition by state), 0),
        (columns(* exclude (row_id, state, date, place, n_places)) is null)::int as "\0_is_missing"
    from history_rows
), past as (
    select row_id,
        lag(columns(* exclude (row_id, state, date)), 1, 0) over w as "\0_lag_1",
        lag(columns(* exclude (row_id, state, date)), 7, 0) over w as "\0_lag_7",
        lag(columns(* exclude (row_id, state, date)), 14, 0) over w as "\0_lag_14",
        avg(columns('^.*icu_bed_[a-z]+$')) over w7 as "\0_rolling_mean_7",
        coalesce(stddev_samp(columns('^.*icu_bed_[a-z]+$')) over w7, 0) as "\0_rolling_std_7",
        avg(columns('^.*icu_bed_[a-z]+$')) over w14 as "\0_rolling_mean_14",
        coalesce(stddev_samp(columns('^.*icu_bed_[a-z]+$')) over w14, 0) as "\0_rolling_std_14",
        avg(columns('^.*icu_bed_[a-z]+$')) over w30 as "\0_rolling_mean_30",
        coalesce(stddev_samp(columns('^.*icu_bed_[a-z]+$')) over w30, 0) as "\0_rolling_std_30",
        avg(columns('^.*icu_bed_[a-z]+$')) over w7 - avg(columns('^.*icu_bed_[a-z]+$')) over w14
            as "\0_trend_7_14",
        list(staffed_adult_icu_bed_occupancy) over (w rows between 1 following and 7 following)
            as ahead
    from filled
    window w as (partition by state order by date, row_id),
        w7 as (w rows 6 preceding), w14 as (w rows 13 preceding), w30 as (w rows 29 preceding)
)
select filled.*,
    columns('occupancy_lag_'), columns('icu_bed_utilization_lag_'), columns('beds_used_lag_'),
    columns('covid_confirmed_lag_'), columns('covid_suspected_lag_'),
    columns('admission_influenza_confirmed_lag_'),
    columns('occupancy_(rolling|trend)_'), columns('utilization_(rolling|trend)_'),
    (isodow(date) - 1)::int as day_of_week, month(date)::int as month,
    (isodow(date) > 5)::int as is_weekend,
    ahead[1] as y_target_1, ahead[2] as y_target_2, ahead[3] as y_target_3, ahead[4] as y_target_4,
    ahead[5] as y_target_5, ahead[6] as y_target_6, ahead[7] as y_target_7
from filled join past using (row_id)
where len(ahead) = 7
