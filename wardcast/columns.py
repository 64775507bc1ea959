"""Column names and column groups for the hospital capacity dataset."""

OCCUPANCY = "staffed_adult_icu_bed_occupancy"
UTILIZATION = "adult_icu_bed_utilization"
ICU_BEDS = "total_staffed_adult_icu_beds"
INPATIENT_BEDS = "inpatient_beds"
INPATIENT_USED = "inpatient_beds_used"
INFLUENZA_ADMISSIONS = "previous_day_admission_influenza_confirmed"

ADMISSIONS = (
    "previous_day_admission_adult_covid_confirmed",
    "previous_day_admission_adult_covid_suspected",
    INFLUENZA_ADMISSIONS,
)

# Measures reported daily by each state, in source column order.
MEASURES = (
    INPATIENT_BEDS,
    INPATIENT_USED,
    "inpatient_beds_used_covid",
    "inpatient_beds_utilization",
    ICU_BEDS,
    UTILIZATION,
    *ADMISSIONS,
    "total_patients_hospitalized_confirmed_influenza",
    "critical_staffing_shortage_today_yes",
    "critical_staffing_shortage_today_no",
    "critical_staffing_shortage_anticipated_within_week_yes",
    "critical_staffing_shortage_anticipated_within_week_no",
    OCCUPANCY,
)

# Numeric fields in the source's JSON schema, which differs from its CSV schema.
JSON_MEASURES = (
    ICU_BEDS,
    OCCUPANCY,
    UTILIZATION,
    INPATIENT_BEDS,
    INPATIENT_USED,
    "inpatient_bed_utilization",
    *ADMISSIONS,
    "total_staffed_pediatric_icu_beds",
    "staffed_pediatric_icu_bed_occupancy",
    "critical_staffing_shortage_today_yes",
    "critical_staffing_shortage_today_no",
    "anticipated_within_week_yes",
    "anticipated_within_week_no",
)

CURATED_MEASURES = (OCCUPANCY, INPATIENT_USED, UTILIZATION)

DAY_KEY = ("state", "date")

# Sort key for feed rows with the same state and date; higher values are more recent.
FEED_ORDER = ("received_at", "row_id")

HORIZONS = (1, 2, 3, 4, 5, 6, 7)
