select *, relative_diff <= 0.01 as within_tolerance from repeat_deviations
