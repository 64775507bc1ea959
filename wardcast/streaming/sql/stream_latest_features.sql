with days as (
    select state, date, staffed_adult_icu_bed_occupancy as value,
        max(date) over (partition by state) - date as age
    from newest_feed_rows
)
select state, max(date) as date, max(value) filter (age = 0) as occupancy,
    max(value) filter (age = 1) as lag_1, max(value) filter (age = 7) as lag_7,
    max(value) filter (age = 14) as lag_14, avg(value) filter (age < 7) as mean_7,
    avg(value) filter (age < 14) as mean_14, avg(value) filter (age < 30) as mean_30,
    stddev_samp(value) filter (age < 7) as std_7
from days
group by state
