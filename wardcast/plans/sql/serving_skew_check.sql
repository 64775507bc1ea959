with sent as (
    select state, date, f.name, if(isnan(f.value), null, f.value) as sent_value
    from (select state, date, unnest(request_features) as f from prediction_audit)
), wanted as (
    select distinct name from sent
    where not regexp_matches(name, '[0-9]$')
        or regexp_matches(name, '_(lag_(1|7|14)|rolling_mean_(7|14|30))$')
), expected as (
    select state, date, name, arg_max(value, row_id) as value from named_features group by all
)
select state, name as feature, count(*) as n_compared,
    count(*) filter (abs(sent_value - value) > 0.00501) as n_mismatched,
    n_mismatched / n_compared as mismatch_rate, max(abs(sent_value - value)) as max_abs_diff
from sent join expected using (state, date, name)
where sent_value is not null
group by state, name
