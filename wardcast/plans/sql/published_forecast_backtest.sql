with versions as (
    select * exclude (pull_id, date_text, bad_date, has_key) from feed_rows where has_key
    union all by name
    select * from daily_rows where state is not null and date is not null
), histories as (
    select * exclude (row_id, received_at)
    from (select distinct pulled_at::date as run_date from pulls)
    join versions on date < run_date and coalesce(received_at::date, run_date) <= run_date
    qualify row_number() over (
        partition by run_date, state, date order by received_at desc nulls last, row_id desc) = 1
), filled as (
    select run_date, state, feature,
        coalesce(value, median(value) over (partition by run_date, state, feature), 0) as value,
        row_number() over (partition by run_date, state, feature order by date desc) - 1
            as rows_back
    from histories
    unpivot include nulls (value for feature in (columns(* exclude (run_date, state, date))))
), parts as (
    select distinct name, regexp_replace(name, '_(lag|rolling_mean)_[0-9]+$', '') as feature,
        coalesce(try_cast(regexp_extract(name, '_lag_([0-9]+)$', 1) as int), 0) as back,
        coalesce(try_cast(regexp_extract(name, '_rolling_mean_([0-9]+)$', 1) as int), 1) as width
    from serving_terms
), inputs as (
    select run_date, state, name,
        coalesce(avg(value) filter (rows_back between back and back + width - 1), 0) as value
    from filled join parts using (feature)
    where width > 0
    group by all
), last_days as (select run_date, state, max(date) as forecast_date from histories group by all),
scored as (
    select run_date, state, horizon, forecast_date, forecast_date + horizon as target_date,
        greatest(0, intercept + sum(weight * case name
            when 'month' then month(forecast_date) when 'day_of_week' then isodow(forecast_date) - 1
            else coalesce(value, fill) end)) as y_pred
    from last_days join serving_terms on true left join inputs using (run_date, state, name)
    group by run_date, state, horizon, forecast_date, intercept
), actuals as (
    select state, date as target_date, staffed_adult_icu_bed_occupancy as y_true
    from versions
    qualify row_number() over (
        partition by state, date order by received_at desc nulls last, row_id desc) = 1
)
select scored.*, y_true from scored left join actuals using (state, target_date)
