select run_id, feature_no, model_name, feature, importance
from run_features
where contains(feature, target_col) and feature <> target_col
    and not regexp_matches(lower(feature), 'lag|rolling|shift|prev|t_minus')
