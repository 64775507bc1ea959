with wanted as (select distinct name from serving_terms),
last_rows as (select state, date from history_rows where place = n_places),
inputs as (select state, name, value from named_features where place = n_places),
terms as (
    select state, date, name, term_no, coalesce(value, fill) as feature_value,
        weight * (feature_value - fill) as contribution
    from last_rows join serving_terms on horizon = 7 left join inputs using (state, name)
)
select state,
    row_number() over (partition by state order by abs(contribution) desc, term_no)::int as place,
    date as forecast_date, name as feature, feature_value, contribution
from terms
qualify place <= 3
