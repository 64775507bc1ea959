select * from registry_log
qualify row_number() over (partition by model_name, stage
    order by registered_at desc, entry_id desc) = 1
