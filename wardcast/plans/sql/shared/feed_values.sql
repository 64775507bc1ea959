select row_id, pull_id, feature, cell,
    case when regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        and isfinite(try_cast(cell as double)) then try_cast(cell as double) end as value
from capacity_feed
unpivot include nulls (
    cell for feature in (columns(* exclude (row_id, pull_id, received_at, state, date))))
