with listed as (
    select *, unnest(terms) as term, generate_subscripts(terms, 1) as term_no from stored_models
), by_horizon as (
    select *, unnest(range(1, 8))::int as horizon from listed
)
select run_id, if(isnan(training_max), null, training_max) as training_max, horizon, term_no,
    term.feature as name, term.median as fill, term.weights[horizon] as weight,
    intercepts[horizon] as intercept
from by_horizon
