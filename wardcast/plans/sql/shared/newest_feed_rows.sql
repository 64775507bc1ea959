select * exclude (date_text, bad_date, has_key)
from feed_rows
where has_key
qualify row_number() over (partition by state, date order by received_at desc, row_id desc) = 1
