select run_id, model_name, target_col, feature_no::int as feature_no, f.name as feature,
    if(isnan(f.importance), null, f.importance) as importance
from (
    select *, unnest(features) as f, generate_subscripts(features, 1) as feature_no
    from training_runs
)
