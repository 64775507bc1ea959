with terms as (
    select * from model_terms
    where run_id = (
        select run_id from stored_models join training_runs using (run_id)
        where status = 'completed' order by finished_at desc nulls last, run_id desc limit 1
    )
), wanted as (select distinct name from terms),
occupancy as (select * from filled_values where feature = 'staffed_adult_icu_bed_occupancy'),
inputs as (select row_id, name, value from named_features),
scored as (
    select row_id, horizon, state, date, place + horizon as place,
        intercept + sum(weight * coalesce(value, fill)) as y_pred
    from occupancy join terms on true left join inputs using (row_id, name)
    where n_places > 35 and n_places - occupancy.place between 7 and 34
    group by row_id, horizon, state, date, occupancy.place, intercept
)
select scored.row_id, horizon, state, scored.date, filled as y_true, y_pred
from scored join occupancy using (state, place)
