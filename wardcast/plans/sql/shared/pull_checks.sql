with by_columns as (
    select pull_id,
        count(*) filter (listed and warning_rate is not null and n_values = 0) as n_without_numbers,
        max(null_rate) filter (listed and null_rate > warning_rate) as worst_rate
    from pull_columns group by pull_id
)
select *,
    3 - len(list_intersect(header, ['state', 'date', 'staffed_adult_icu_bed_occupancy']))
        as n_lacking,
    n_lacking = 0 as required_columns,
    n_bad_dates = 0 as date_parseable,
    n_without_numbers = 0 as numeric_parseable,
    100 * duplicate_rows < n_rows as no_duplicates,
    worst_rate is null as missingness_ok,
    n_out_of_range = 0 as utilization_ok,
    n_bad_dates = 0 and coalesce(days_behind <= 2, true) as freshness_ok,
    required_columns and date_parseable and numeric_parseable and no_duplicates as passed
from pull_counts join by_columns using (pull_id)
