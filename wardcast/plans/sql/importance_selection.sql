with ranked as (
    select *, count(importance) over (partition by run_id) = 0 as unranked,
        row_number() over (partition by run_id order by importance desc nulls last, feature_no)
            as rank
    from run_features
)
select run_id, feature_no, feature, importance, if(unranked, null, rank)::int as place,
    unranked or importance >= 0.01 as by_threshold, unranked or rank <= 10 as by_top_k
from ranked
where unranked or importance is not null and (by_threshold or by_top_k)
