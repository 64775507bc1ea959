select * from model_terms
where run_id = (
    select run_id from stage_holders
    where model_name = 'occupancy_ridge' and stage in ('Production', 'Staging')
    order by stage limit 1
)
