with requests as (
    select distinct request_id, received_at,
        json_extract(if(json_valid(body), body, null), '$.features') as features
    from predict_requests
), cells as (
    select *, list_contains(json_keys(features), name) as present,
        json_extract_string(features, '/' || name) as cell,
        case when regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            and isfinite(try_cast(cell as double)) then try_cast(cell as double) end as value
    from requests join serving_terms on true
)
select request_id, received_at, horizon,
    case when json_type(features) is distinct from 'OBJECT' then 'malformed'
        when not bool_and(present) then 'missing_features'
        when count(value) < count(cell) then 'bad_value' else 'ok' end as status,
    if(status = 'missing_features', string_agg(name, ',' order by name) filter (not present), null)
        as missing,
    if(status = 'ok', intercept + sum(weight * coalesce(value, fill)), null) as raw,
    case when raw < 0 then 'negative_prediction'
        when training_max > 0 and raw > 2 * training_max then 'exceeds_2x_training_max' end as flag
from cells
group by request_id, received_at, features, horizon, intercept, training_max
