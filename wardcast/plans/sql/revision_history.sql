with sightings as (
    select state, date, received_at, pull_id, staffed_adult_icu_bed_occupancy as occupancy
    from feed_rows
    where has_key
    qualify row_number() over (partition by state, date, received_at order by row_id desc) = 1
), changes as (
    select * from sightings
    window seen as (partition by state, date order by received_at)
    qualify row_number() over seen = 1 or occupancy is distinct from lag(occupancy) over seen
)
select state, date, row_number() over versions::int as version_no, occupancy,
    received_at as valid_from, lead(received_at) over versions as valid_to, pull_id
from changes
window versions as (partition by state, date order by received_at)
