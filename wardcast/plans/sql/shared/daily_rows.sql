select row_id, state, date,
    if(isnan(columns(* exclude (row_id, state, date))),
        null, columns(* exclude (row_id, state, date)))
from capacity_daily
