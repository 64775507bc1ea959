with cells as (
    select *, [*columns(* exclude (row_id, pull_id, received_at, state, date))] as variant
    from capacity_feed
)
select pull_id, state, date, count(*) as n_rows, count(*) - 1 as n_surplus,
    count(distinct variant) as n_variants, n_variants > 1 as conflicting,
    min(row_id) as first_row_id, max(row_id) as last_row_id
from cells
group by pull_id, state, date
having count(*) > 1
