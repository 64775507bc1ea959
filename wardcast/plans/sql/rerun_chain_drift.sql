with recursive runs as (select * from run_rows),
chains as (
    select run_id, run_id as root_run_id, 0 as depth, asymmetric_rmse as c, asymmetric_rmse as r
    from runs
    where not coalesce(previous_run_id < run_id
        and previous_run_id in (select run_id from runs), false)
    union all
    select runs.run_id, root_run_id, depth + 1, asymmetric_rmse, r
    from chains join runs on previous_run_id = chains.run_id and runs.run_id > chains.run_id
)
select run_id, root_run_id, depth,
    case when r <> 0 then abs(c - r) / abs(r) when c = r then 0 when c <> r then 'inf'::double end
        as relative_diff,
    relative_diff <= 0.01 as within_tolerance
from chains
