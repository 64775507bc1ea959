select row_id, state, date, feature, value, date < date '2024-06-01' as is_baseline
from daily_rows
unpivot include nulls (value for feature in (columns(* exclude (row_id, state, date))))
