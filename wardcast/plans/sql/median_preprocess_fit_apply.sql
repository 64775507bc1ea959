with fitted as (
    select feature, median(value) as fill, count(value) < count(*) as flagged
    from daily_values where is_baseline group by feature having fill is not null
), later as (select * from daily_values join fitted using (feature) where not is_baseline)
select row_id, feature, coalesce(value, fill) as feature_value from later
union all
select row_id, feature || '_is_missing', (value is null)::double from later where flagged
