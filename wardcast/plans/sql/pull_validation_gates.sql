select pull_id, n_rows, required_columns, date_parseable, numeric_parseable, no_duplicates,
    missingness_ok, utilization_ok, freshness_ok, if(passed, 'PASS', 'FAIL') as overall_status
from pull_checks
