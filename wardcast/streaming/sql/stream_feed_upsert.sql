select state, date, * exclude (state, date) from newest_feed_rows
