with sizes as (select source, grp, count(value) as n_current from observed group by all),
sums as (select source, grp, sum(psi_term) as total from drift_bins group by all),
known as (select source, count(value) as n from baseline group by source)
select source, grp, coalesce(n, 0) as n_baseline, n_current, coalesce(total, 0) as psi,
    case when psi >= 0.2 then 'significant' when psi >= 0.1 then 'moderate' else 'none' end
        as psi_level
from sizes left join sums using (source, grp) left join known using (source)
