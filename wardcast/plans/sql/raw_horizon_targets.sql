with weeks as (
    select *, list(staffed_adult_icu_bed_occupancy) over (partition by state order by place
        rows between 1 following and 7 following) as ahead
    from history_rows
)
select row_id, state, date, staffed_adult_icu_bed_occupancy,
    ahead[1] as staffed_adult_icu_bed_occupancy_t_plus_1,
    ahead[2] as staffed_adult_icu_bed_occupancy_t_plus_2,
    ahead[3] as staffed_adult_icu_bed_occupancy_t_plus_3,
    ahead[4] as staffed_adult_icu_bed_occupancy_t_plus_4,
    ahead[5] as staffed_adult_icu_bed_occupancy_t_plus_5,
    ahead[6] as staffed_adult_icu_bed_occupancy_t_plus_6,
    ahead[7] as staffed_adult_icu_bed_occupancy_t_plus_7
from weeks
where list_count(ahead) = 7
