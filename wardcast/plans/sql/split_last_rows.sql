select row_id, state, date, n_places - place + 1 as rows_from_end,
    if(n_places > 28 and rows_from_end <= 28, 'test', 'train') as split
from history_rows
