with marked as (
    select *, bool_and(overall_drift = 'significant_drift')
        over (partition by model_name order by file_name desc) as in_streak
    from report_rows
), streaks as (
    select model_name, count(*) filter (in_streak) as drift_streak from marked group by all
), trained as (
    select model_name, max(finished_at) as last_trained_at
    from training_runs where status = 'completed' group by model_name
)
select model_name, overall_drift, (doc ->> '$.health_report.n_rows')::bigint as n_rows,
    drift_streak, last_trained_at,
    case when drift_streak >= 1 and n_rows >= 30 then 'drift'
        when last_trained_at is null
            or epoch_us(last_trained_at) <= epoch_us(timestamp '2024-06-24') then 'schedule'
        else 'none' end as decision
from marked join streaks using (model_name) left join trained using (model_name)
where is_newest
