with training as (select * from daily_values where is_baseline)
select feature, count(row_id) as n_rows,
    (n_rows - count(value)) / nullif(n_rows, 0) as missingness,
    count(value) as n_values, count(distinct value) as n_distinct, avg(value) as mean,
    stddev_samp(value) as std, quantile_cont(value, 0.05) as p5, median(value) as median,
    quantile_cont(value, 0.95) as p95
from measure_names left join training using (feature)
group by feature
