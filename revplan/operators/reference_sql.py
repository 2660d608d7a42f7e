"""Reference SQL of job results, written independently of the Spark code.

Each statement states in plain SQL (DuckDB dialect, raw tables registered as
views under their names) what a job returns. The test suite runs both and
compares the results; a statement is a specification, not an execution path.
"""

from __future__ import annotations

# A trimmed text is a date when it is ISO yyyy-mm-dd naming a real day, optionally
# followed by "T" and a time part.
_ISO = "regexp_full_match(trim({x}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T[0-9]{{2}}:[0-9]{{2}}.*)?')"


def _date(x: str) -> str:
    return f"(case when {_ISO.format(x=x)} then try_strptime(substr(trim({x}), 1, 10), '%Y-%m-%d')::date end)"


CURRENT_SUBS = (
    "cur as (select * from subscriptions "
    "qualify row_number() over (partition by subscription_id order by ingested_at desc) = 1)"
)
MONTH_ENDS = (
    "months as (select last_day(d::date) as month_end "
    "from range(timestamp '2024-01-01', timestamp '2029-01-01', interval 1 month) t(d))"
)
LEDGER = f"""{CURRENT_SUBS},
{MONTH_ENDS},
typed as (select *, {_date('start_date')} as s, {_date('end_date')} as e from cur),
ledger as (
  select t.company_id, m.month_end, t.subscription_id, t.customer_id, t.mrr, t.currency
  from typed t join months m
    on t.s is not null and t.s <= m.month_end
   and (t.end_date is null or (t.e is not null and t.e > m.month_end))
)"""
SNAPSHOT = f"""{LEDGER},
snapshot as (
  select company_id, 2 as scenario_id, month_end, count(distinct customer_id) as active_customers,
         sum(mrr) as total_mrr, 12 * sum(mrr) as total_arr
  from ledger group by company_id, month_end
)"""

# The chosen plan revision: highest revision whose body is a JSON object with an
# operating_plan object; years are its integer keys.
PLAN = """docs as (
  select distinct company_id, revision, body from plan_contracts
),
parsed as (
  select company_id, revision, body from docs
  where json_valid(body) and json_type(body) = 'OBJECT' and json_type(body, '$.operating_plan') = 'OBJECT'
),
chosen as (
  select * from parsed qualify row_number() over (partition by company_id order by revision desc) = 1
),
years as (
  select c.company_id, c.revision, k.key as year_key, json_extract(c.body, '$.operating_plan') -> k.key as y,
         c.body
  from chosen c, unnest(json_keys(json_extract(c.body, '$.operating_plan'))) k(key)
  where regexp_full_match(k.key, '[0-9]+')
),
plan as (
  select company_id, revision, year_key::int as fiscal_year,
    case when json_type(y, '$.regime') in ('UBIGINT', 'BIGINT', 'DOUBLE') then (y ->> '$.regime')::double end as regime,
    case when json_type(y, '$.customers_end') in ('UBIGINT', 'BIGINT', 'DOUBLE')
         then (y ->> '$.customers_end')::double end as customers_end,
    case when json_type(y, '$.revenue_target') in ('UBIGINT', 'BIGINT', 'DOUBLE')
         then (y ->> '$.revenue_target')::double end as revenue_target,
    case when json_type(y, '$.gross_margin') in ('UBIGINT', 'BIGINT', 'DOUBLE')
         then (y ->> '$.gross_margin')::double end as gross_margin,
    case when json_type(y, '$.opex_fixed') in ('UBIGINT', 'BIGINT', 'DOUBLE')
         then (y ->> '$.opex_fixed')::double end as opex_fixed,
    case when json_type(y, '$.marketing_spend') in ('UBIGINT', 'BIGINT', 'DOUBLE')
         then (y ->> '$.marketing_spend')::double end as marketing_spend,
    case when json_type(y, '$.ev_multiple') in ('UBIGINT', 'BIGINT', 'DOUBLE')
         then (y ->> '$.ev_multiple')::double end as ev_multiple,
    try_cast(body ->> '$.regime_switch_year' as double)::int as regime_switch_year
  from years
)"""
BUDGET = f"""{PLAN},
budget as (
  select p.company_id, 1 as scenario_id, last_day(make_date(p.fiscal_year, m.m, 1)) as month_end, p.fiscal_year,
         p.revenue_target / 12 as budget_mrr,
         coalesce2 + (p.customers_end - coalesce2) / 12 * m.m as budget_customers,
         p.revenue_target as budget_arr, p.ev_multiple
  from (select p.*, case when q.company_id is null then 0.0 else q.customers_end end as coalesce2
        from plan p left join plan q on q.company_id = p.company_id and q.fiscal_year = p.fiscal_year - 1) p,
       range(1, 13) m(m)
)"""

REFERENCE_SQL: dict[str, str] = {
    "stage_budget": f"""select company_id, scenario_id, {_date('month_end')} as month_end, fiscal_year,
        budget_mrr, budget_customers, budget_arr, ev_multiple from budget_feed""",
    "delivered_budget_reconciliation": f"""with {BUDGET},
        delivered as (select *, {_date('month_end')} as day from budget_feed where scenario_id = 1 and {_date('month_end')} is not null
          qualify row_number() over (partition by company_id, {_date('month_end')} order by delivered_at desc, month_end desc) = 1)
        select coalesce(d.company_id, b.company_id) as company_id, coalesce(d.day, b.month_end) as month_end,
          d.budget_mrr as delivered_mrr, b.budget_mrr as planned_mrr,
          (d.budget_mrr - b.budget_mrr) / nullif(b.budget_mrr, 0) as mrr_gap,
          d.budget_customers as delivered_customers, b.budget_customers as planned_customers,
          d.budget_customers - b.budget_customers as customer_gap
        from delivered d full join budget b on b.company_id = d.company_id and b.month_end = d.day""",
    "contract_roundtrip": f"with {PLAN} select * exclude (revision) from plan",
    "subscription_months": f"with {LEDGER} select * from ledger",
    "monthly_snapshot": f"with {SNAPSHOT} select * from snapshot",
    "forecast_input": f"with {SNAPSHOT} select company_id, month_end as ds, total_mrr as y from snapshot",
    "monthly_snapshot_by_currency": f"""with {LEDGER}
select company_id, upper(trim(currency)) as currency, month_end, count(distinct customer_id) as active_customers,
       sum(mrr) as total_mrr
from ledger group by company_id, upper(trim(currency)), month_end""",
    "active_as_of": f"""with {CURRENT_SUBS},
typed as (select *, {_date('start_date')} as s, {_date('end_date')} as e from cur)
select subscription_id, customer_id, company_id, s as start_date, e as end_date, mrr from typed
where s is not null and s <= date '2026-12-31' and (end_date is null or (e is not null and e > date '2026-12-31'))""",
    "subscription_quarantine": f"""with {CURRENT_SUBS},
typed as (select *, {_date('start_date')} as s, {_date('end_date')} as e from cur),
known as (select distinct customer_id from subscribers)
select subscription_id, t.customer_id, company_id, s as start_date, e as end_date,
  case when s is null then 'bad_start'
       when end_date is not null and e is null then 'bad_end'
       when e is not null and e <= s then 'inverted'
       when mrr is null then 'null_mrr'
       when k.customer_id is null then 'unknown_customer' end as reason
from typed t left join known k on k.customer_id = t.customer_id""",
    "contract_ingest": f"with {PLAN} select * from plan",
    "budget_phasing": f"with {BUDGET} select * from budget",
    "budget_valuation": f"""with {BUDGET}
select company_id, 1 as scenario_id, month_end, budget_arr as total_arr, ev_multiple,
       budget_arr * ev_multiple as valuation_ev from budget""",
    "actual_valuation": f"""with {SNAPSHOT}, {BUDGET}
select s.company_id, 2 as scenario_id, s.month_end, s.total_arr, b.ev_multiple, s.total_arr * b.ev_multiple as valuation_ev
from snapshot s left join budget b on b.company_id = s.company_id and b.month_end = s.month_end""",
    "annual_revenue": f"""with {SNAPSHOT}, {BUDGET}
select company_id, 'ACT' as scenario, year(month_end)::int as year, sum(total_mrr) as revenue
from snapshot group by all
union all
select company_id, 'BUD', fiscal_year, sum(budget_mrr) from budget group by all""",
    "customer_variance": f"""with {SNAPSHOT}, {BUDGET}
select s.company_id, year(s.month_end)::int as year, s.active_customers as act_cust, b.budget_customers as bud_cust,
       case when b.budget_customers <> 0 then (s.active_customers - b.budget_customers) / b.budget_customers end
         as pct_error
from snapshot s join budget b
  on b.company_id = s.company_id and month(b.month_end) = 12 and b.fiscal_year = year(s.month_end)
where month(s.month_end) = 12""",
    "surviving_customers": f"""with c as (
  select * from subscribers qualify row_number() over (partition by customer_id order by updated_at desc) = 1
), t as (select customer_id, company_id, {_date('acquisition_date')} as acquisition_date from c)
select * from t where acquisition_date <= date '2026-12-31'
  and customer_id not in (select customer_id from churn_events where churn_date <= date '2026-12-31')""",
    "apply_churn": f"""with {CURRENT_SUBS},
ch as (select customer_id, min(churn_date) as churned_on from churn_events group by customer_id)
select subscription_id, c.customer_id, start_date,
       case when end_date is null and churned_on is not null then strftime(churned_on, '%Y-%m-%d') else end_date end
         as end_date,
       churned_on
from cur c left join ch on ch.customer_id = c.customer_id""",
    "plan_header": """with h as (
  select company_id, min(row_idx) as row_idx from plan_cells
  where sheet = '02_Model' and col_idx = 0 and trim(value) = 'Fiscal Year' group by company_id
)
select c.company_id, c.col_idx, trunc(try_cast(trim(c.value) as double))::int as fiscal_year
from plan_cells c join h on h.company_id = c.company_id and h.row_idx = c.row_idx
where c.sheet = '02_Model' and c.col_idx between 1 and 5
  and regexp_full_match(trim(c.value), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')""",
    "sheet_records": """select b.company_id, b.sheet, b.row_idx as record_no, h.value as field, b.value
from plan_cells b join plan_cells h
  on h.company_id = b.company_id and h.sheet = b.sheet and h.col_idx = b.col_idx and h.row_idx = 0
where b.row_idx > 0
  and b.sheet in ('EXPORT_META', 'EXP_NOISE', 'EXP_CHURN', 'EXP_MIX', 'EXP_CHANNEL', 'EXPORT_SEAS')""",
    "onboard_signups": """with s as (select * from signups qualify row_number() over (partition by signup_id order by received_at, signup_ts, company_id, segment nulls first, channel_id nulls first, plan_id, mrr nulls first) = 1)
select company_id,
  1000 + row_number() over (partition by company_id order by signup_ts, signup_id) as customer_id,
  signup_id, (signup_ts at time zone 'UTC')::date as acquisition_date,
  case when lower(trim(segment)) = 'smb' then 'SMB' when lower(trim(segment)) = 'mid' then 'Mid'
       when lower(trim(segment)) = 'enterprise' then 'Enterprise' else trim(segment) end as segment,
  'sub_' || (1000 + row_number() over (partition by company_id order by signup_ts, signup_id))::varchar
    as subscription_id,
  mrr, null::date as end_date
from s""",
    "training_window": f"""with {SNAPSHOT}
select company_id, month_end as ds, total_mrr as y from snapshot
where total_mrr is not null and month_end between date '2026-01-01' and date '2026-12-31'""",
    "trend_fit": f"""with {SNAPSHOT},
tr as (select company_id, month_end as ds, total_mrr as y from snapshot
       where total_mrr is not null and month_end between date '2026-01-01' and date '2026-12-31'),
t as (select *, min(ds) over (partition by company_id) as first_ds from tr),
u as (select *, (ds - first_ds)::double as tt from t),
a as (select company_id, first_ds, count(*) as n, avg(tt) as mean_t, avg(y) as mean_y,
             count(distinct ds) as nd from u group by all),
s as (select u.company_id, a.first_ds, a.n, a.mean_t, a.mean_y,
        sum((tt - mean_t) * (tt - mean_t)) as sxx, sum((tt - mean_t) * (y - mean_y)) as sxy,
        sum((y - mean_y) * (y - mean_y)) as syy
      from u join a using (company_id) where a.nd >= 2 group by all)
select company_id, first_ds, n, mean_y - sxy / sxx * mean_t as intercept, sxy / sxx as slope, mean_t, sxx, sxy, syy
from s""",
    "ledger_refresh": f"""with {SNAPSHOT}, {BUDGET}
select company_id, month_end, 'ACT' as scenario, 2 as scenario_id, active_customers::double as customers,
       total_mrr as mrr, total_arr as arr from snapshot
union all
select company_id, month_end, 'BUD', 1, budget_customers, budget_mrr, budget_arr from budget""",
    "warehouse_build": f"""with {SNAPSHOT}, {BUDGET}
select s.company_id, 2 as scenario_id, s.month_end, s.total_arr, b.ev_multiple, s.total_arr * b.ev_multiple as valuation_ev
from snapshot s left join budget b on b.company_id = s.company_id and b.month_end = s.month_end
union all
select company_id, 1, month_end, budget_arr, ev_multiple, budget_arr * ev_multiple from budget""",
    "validation_verdict": f"""with {SNAPSHOT}, {BUDGET},
v as (
  select s.company_id,
         case when b.budget_customers <> 0 then (s.active_customers - b.budget_customers) / b.budget_customers end
           as pct_error
  from snapshot s join budget b
    on b.company_id = s.company_id and month(b.month_end) = 12 and b.fiscal_year = year(s.month_end)
  where month(s.month_end) = 12
)
select c.company_id, coalesce(bool_and(coalesce(abs(v.pct_error) <= 0.01, false)), true) as passed,
       count(v.company_id) as checks
from companies c left join v on v.company_id = c.company_id group by c.company_id""",
}


# Plan views built on the chosen revision's records.
_SEAS = f"""{PLAN},
plan_companies as (select company_id from chosen),
seas_rec as (
  select c.company_id, r.pos, (r.rec ->> '$.month')::int as month,
         try_cast(r.rec ->> '$.seasonality_weight' as double) as w
  from chosen c, unnest(json_extract(c.body, '$.export_seas[*]')) with ordinality as r(rec, pos)
),
seas_last as (
  select company_id, month, w from seas_rec where month between 1 and 12
  qualify row_number() over (partition by company_id, month order by pos desc) = 1
),
weights as (
  select p.company_id, m.m::int as month, coalesce(s.w, 1.0) as weight
  from plan_companies p cross join range(1, 13) m(m)
  left join seas_last s on s.company_id = p.company_id and s.month = m.m
)"""

REFERENCE_SQL.update({
    "seasonal_share": f"""with {_SEAS}
select company_id, month, weight,
  case when sum(weight) over (partition by company_id order by month rows between current row and unbounded following) > 0
       then weight / sum(weight) over (partition by company_id order by month
                                       rows between current row and unbounded following)
       else 0.0 end as share
from weights""",
    "regime_changes": f"""with {PLAN},
withprev as (
  select p.*, q.company_id is not null as has_prev, q.customers_end as prev_ce
  from plan p left join plan q on q.company_id = p.company_id and q.fiscal_year = p.fiscal_year - 1
),
r as (
  select *, coalesce(lag(regime) over (partition by company_id order by fiscal_year), 1.0) as prev_regime
  from withprev where regime is not null
)
select company_id, fiscal_year, regime, make_date(fiscal_year, 1, 1) as effective_date,
  case when revenue_target is null or customers_end is null or (has_prev and prev_ce is null) then null
       when ((case when has_prev then prev_ce else 0 end) + customers_end) / 2 > 0
       then revenue_target / (((case when has_prev then prev_ce else 0 end) + customers_end) / 2) / 12
       else 0.0 end as target_arpu
from r where regime > prev_regime""",
    "revenue_variance": f"""with {SNAPSHOT}, {BUDGET},
a as (select company_id, year(month_end)::int as year, sum(total_mrr) as rev from snapshot group by all),
b as (select company_id, fiscal_year as year, sum(budget_mrr) as rev from budget group by all)
select a.company_id, a.year, a.rev as act_rev_total, b.rev as bud_rev_total,
       case when b.rev <> 0 then (a.rev - b.rev) / b.rev end as pct_error
from a join b using (company_id, year)""",
    "budget_vs_actual_monthly": f"""with {SNAPSHOT}, {BUDGET}
select coalesce(s.company_id, b.company_id) as company_id, coalesce(s.month_end, b.month_end) as month_end,
  s.active_customers as act_customers, s.total_mrr as act_mrr, s.total_arr as act_arr,
  b.budget_customers as bud_customers, b.budget_mrr as bud_mrr, b.budget_arr as bud_arr,
  case when b.budget_arr <> 0 then (s.total_arr - b.budget_arr) / b.budget_arr end as arr_gap,
  s.active_customers - b.budget_customers as customer_gap
from snapshot s full join budget b on b.company_id = s.company_id and b.month_end = s.month_end""",
    "arrival_profile": """with s as (select company_id, (signup_ts at time zone 'UTC')::date as day from signups qualify row_number() over (partition by signup_id order by received_at, signup_ts, company_id, segment nulls first, channel_id nulls first, plan_id, mrr nulls first) = 1),
span as (select (date '2028-12-31' - date '2023-01-01' + 1) as n),
d as (select company_id, day, count(*) as k from s where day between date '2023-01-01' and date '2028-12-31' group by all),
c as (select company_id, sum(k) as total, count(*) as busy from d group by all),
h as (select company_id, k, count(*) as days from d group by all
      union all select company_id, 0, (select n from span) - busy from c where busy < (select n from span))
select h.company_id, h.k, h.days, c.total / (select n from span) as mean,
  exp(-(c.total / (select n from span)) + h.k * ln(c.total / (select n from span)) - lgamma(h.k + 1)) as poisson_prob
from h join c using (company_id)""",
    "future_periods": f"""with {SNAPSHOT},
tr as (select company_id, max(month_end) as last from snapshot
       where total_mrr is not null and month_end between date '2026-01-01' and date '2026-12-31' group by all)
select company_id, s.step::int as step, last_day(date_trunc('month', last) + to_months(s.step::int))::date as ds
from tr, range(1, 25) s(step)""",
    "holdout_split": f"""with {SNAPSHOT},
s as (select company_id, month_end as ds, total_mrr as y,
             case when month_end < date '2026-01-01' then 'train' else 'test' end as role
      from snapshot where total_mrr is not null and month_end <= date '2026-12-31')
select * from s where company_id in (
  select company_id from s group by company_id having sum(case when role = 'train' then 1 else 0 end) >= 24)""",
})


_NUM = "regexp_full_match(trim({x}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
WORKBOOK = f"""header as (
  select company_id, min(row_idx) as r from plan_cells
  where sheet = '02_Model' and col_idx = 0 and trim(value) = 'Fiscal Year' group by company_id
),
hyears as (
  select c.company_id, c.col_idx, trunc(try_cast(trim(c.value) as double))::int as fiscal_year
  from plan_cells c join header h on h.company_id = c.company_id and c.row_idx = h.r
  where c.sheet = '02_Model' and c.col_idx between 1 and 5 and {_NUM.format(x='c.value')}
),
labels as (
  select company_id, row_idx, case trim(value)
    when 'Customer Count' then 'customers_end' when 'Total Revenue' then 'revenue_target'
    when 'OpEx' then 'opex_fixed' when 'S&M' then 'marketing_spend' when 'Gross Margin %' then 'gross_margin'
    when 'Multiple' then 'ev_multiple' when 'Regime' then 'regime' end as metric
  from plan_cells where sheet = '02_Model' and col_idx = 0
),
vals as (
  select l.company_id, y.fiscal_year, l.metric, c.row_idx, try_cast(trim(c.value) as double) as v
  from plan_cells c
  join labels l on l.company_id = c.company_id and l.row_idx = c.row_idx
  join hyears y on y.company_id = c.company_id and y.col_idx = c.col_idx
  where c.sheet = '02_Model' and l.metric is not null and {_NUM.format(x='c.value')}
),
lastv as (
  select * from vals qualify row_number() over (partition by company_id, fiscal_year, metric order by row_idx desc) = 1
),
wide as (
  select y.company_id, y.fiscal_year,
    max(case when metric = 'customers_end' then v end) as customers_end,
    max(case when metric = 'revenue_target' then v end) as revenue_target,
    max(case when metric = 'opex_fixed' then v end) as opex_fixed,
    max(case when metric = 'marketing_spend' then v end) as marketing_spend,
    max(case when metric = 'gross_margin' then v end) as gross_margin,
    max(case when metric = 'ev_multiple' then v end) as ev_multiple,
    max(case when metric = 'regime' then v end) as regime
  from (select distinct company_id, fiscal_year from hyears) y
  left join lastv l on l.company_id = y.company_id and l.fiscal_year = y.fiscal_year
  group by y.company_id, y.fiscal_year
),
scaled as (
  select company_id, fiscal_year, customers_end, revenue_target * 1000 as revenue_target,
         opex_fixed * 1000 as opex_fixed, marketing_spend * 1000 as marketing_spend, gross_margin, ev_multiple, regime
  from wide
)"""


def _arpu_sql(plan: str, base_year: bool) -> str:
    """ARPU of each plan year; the base year opens at its own close when ``base_year``."""
    open_ = "case when q.company_id is not null then q.customers_end " + (
        "when p.fiscal_year = 2024 then p.customers_end " if base_year else "") + "else 0.0 end"
    return f"""select p.company_id, p.fiscal_year,
  case when p.revenue_target is null or p.customers_end is null or ({open_}) is null then null
       when (({open_}) + p.customers_end) / 2 > 0 then p.revenue_target / ((({open_}) + p.customers_end) / 2) / 12
       else 0.0 end as arpu
from {plan} p left join {plan} q on q.company_id = p.company_id and q.fiscal_year = p.fiscal_year - 1"""


def _phase_sql(plan: str) -> str:
    return f"""select p.company_id, 1 as scenario_id, last_day(make_date(p.fiscal_year, m.m, 1)) as month_end,
  p.fiscal_year, p.revenue_target / 12 as budget_mrr,
  prev + (p.customers_end - prev) / 12 * m.m as budget_customers, p.revenue_target as budget_arr, p.ev_multiple
from (select p.*, case when q.company_id is null then 0.0 else q.customers_end end as prev
      from {plan} p left join {plan} q on q.company_id = p.company_id and q.fiscal_year = p.fiscal_year - 1) p,
     range(1, 13) m(m)"""


_CHURN_REC = """churn_rec as (
  select c.company_id, r.pos, lower(trim(r.rec ->> '$.segment')) as seg_key,
         try_cast(r.rec ->> '$.base_multiplier' as double) as base_multiplier,
         try_cast(r.rec ->> '$.tenure_decay_beta' as double) as tenure_decay_beta
  from chosen c, unnest(json_extract(c.body, '$.exp_churn[*]')) with ordinality as r(rec, pos)
),
churn_first as (
  select * from churn_rec where seg_key is not null
  qualify row_number() over (partition by company_id, seg_key order by pos) = 1
),
latest_cust as (
  select * from subscribers qualify row_number() over (partition by customer_id order by updated_at desc) = 1
),
params as (
  select l.customer_id, l.company_id, l.segment,
         case when f.company_id is null then 1.0 else f.base_multiplier end as base_multiplier,
         case when f.company_id is null then 0.1 else f.tenure_decay_beta end as tenure_decay_beta
  from latest_cust l left join churn_first f on f.company_id = l.company_id and f.seg_key = lower(trim(l.segment))
)"""

_HAZARD = f"""{PLAN},
{_CHURN_REC},
surv as (
  select customer_id, company_id, {_date('acquisition_date')} as acquisition_date from latest_cust
),
kept as (
  select * from surv where acquisition_date <= date '2026-12-31'
    and customer_id not in (select customer_id from churn_events where churn_date <= date '2026-12-31')
),
hazard as (
  select k.customer_id, k.company_id, greatest(1.0, (date '2026-12-31' - k.acquisition_date) / 30.0) as tenure_months,
         (1 - pow(0.85, 1.0 / 12)) * coalesce(p.base_multiplier, 1.0)
           * pow(greatest(1.0, (date '2026-12-31' - k.acquisition_date) / 30.0), -coalesce(p.tenure_decay_beta, 0.1))
           as probability
  from kept k left join params p on p.customer_id = k.customer_id
)"""

_OPEN_AT = """select t.company_id, d.day, count(distinct t.customer_id) as opening
  from typed t join ({days}) d on t.company_id = d.company_id
   and t.s is not null and t.s <= d.day and (t.end_date is null or (t.e is not null and t.e > d.day))
  group by all"""

_TYPED = f"""{CURRENT_SUBS},
typed as (select *, {_date('start_date')} as s, {_date('end_date')} as e from cur)"""

_FIT = f"""{SNAPSHOT},
tr as (select company_id, month_end as ds, total_mrr as y from snapshot
       where total_mrr is not null and month_end between date '2026-01-01' and date '2026-12-31'),
t0 as (select *, min(ds) over (partition by company_id) as first_ds from tr),
u as (select *, (ds - first_ds)::double as tt from t0),
a as (select company_id, first_ds, count(*) as n, avg(tt) as mean_t, avg(y) as mean_y, count(distinct ds) as nd
      from u group by all),
sums as (select u.company_id, a.first_ds, a.n, a.mean_t, a.mean_y,
        sum((tt - a.mean_t) * (tt - a.mean_t)) as sxx, sum((tt - a.mean_t) * (y - a.mean_y)) as sxy,
        sum((y - a.mean_y) * (y - a.mean_y)) as syy
      from u join a on a.company_id = u.company_id where a.nd >= 2
      group by u.company_id, a.first_ds, a.n, a.mean_t, a.mean_y),
fit as (select company_id, first_ds, n, mean_y - sxy / sxx * mean_t as intercept, sxy / sxx as slope, mean_t,
               sxx, sxy, syy from sums),
lasts as (select company_id, max(ds) as last from tr group by all),
fut as (select company_id, s.step::int as step, last_day(date_trunc('month', last) + to_months(s.step::int))::date as ds
        from lasts, range(1, 25) s(step)),
hol as (select distinct c.company_id, h.ds, upper(trim(h.holiday)) as name
        from companies c join holidays h on h.calendar_code = c.holiday_calendar),
res as (select tr.company_id, tr.ds, tr.y - (f.intercept + f.slope * (tr.ds - f.first_ds)) as resid
        from tr join fit f on f.company_id = tr.company_id),
eff as (select r.company_id, h.name, avg(resid) as effect
        from res r join hol h on h.company_id = r.company_id and h.ds = r.ds group by all),
he as (
  select f.company_id, f.ds,
         coalesce(list_sort(list(distinct h.name) filter (where h.name is not null)), []::varchar[]) as holiday_names,
         coalesce(sum(coalesce(e.effect, 0.0)) filter (where h.name is not null), 0.0) as effect
  from fut f left join hol h on h.company_id = f.company_id and h.ds = f.ds
  left join eff e on e.company_id = f.company_id and e.name = h.name
  group by f.company_id, f.ds
),
fct as (
  select f.company_id, f.ds as month_end, 'FCT' as scenario, 3 as scenario_id, 0.0 as customers,
         greatest(0.0, t.intercept + t.slope * (f.ds - t.first_ds) + he.effect) as mrr,
         12 * greatest(0.0, t.intercept + t.slope * (f.ds - t.first_ds) + he.effect) as arr
  from fut f join fit t on t.company_id = f.company_id
  join he on he.company_id = f.company_id and he.ds = f.ds
  where f.ds > date '2026-12-31'
)"""

_REPORT = f"""{_FIT}, {BUDGET},
report as (
  select company_id, month_end, 'ACT' as scenario, 2 as scenario_id, active_customers::double as customers,
         total_mrr as mrr, total_arr as arr from snapshot
  union all
  select company_id, month_end, 'BUD', 1, budget_customers, budget_mrr, budget_arr from budget
  union all
  select * from fct
)"""

REFERENCE_SQL.update({
    "plan_pivot": f"with {WORKBOOK} select * from wide",
    "scale_plan_units": f"with {WORKBOOK} select * from scaled",
    "implied_arpu": f"with {WORKBOOK} {_arpu_sql('scaled', True)}",
    "workbook_budget": f"with {WORKBOOK} {_phase_sql('scaled')}",
    "regime_switch_year": f"""with a as (select * from plan_cells where sheet = 'Assumptions'),
lab as (select distinct company_id, row_idx from a where value like '%Regime Switch%' or value like '%Transition Year%'),
cand as (
  select a.company_id, a.row_idx, a.col_idx, try_cast(trim(a.value) as double) as y
  from a join lab using (company_id, row_idx)
  where {_NUM.format(x='a.value')} and try_cast(trim(a.value) as double) > 2020
    and try_cast(trim(a.value) as double) < 2040
),
firstc as (select * from cand qualify row_number() over (partition by company_id order by row_idx, col_idx) = 1)
select c.company_id, coalesce(trunc(f.y)::int, 4) as regime_switch_year, f.y is null as is_default
from (select distinct company_id from a) c left join firstc f using (company_id)""",
    "noise_params": f"""with {PLAN},
nrec as (
  select c.company_id, r.pos, r.rec ->> '$.metric' as metric, try_cast(r.rec ->> '$.sigma' as double) as sigma,
         try_cast(r.rec ->> '$.rho' as double) as rho
  from chosen c, unnest(json_extract(c.body, '$.exp_noise[*]')) with ordinality as r(rec, pos)
),
nc as (select * from nrec where metric = 'new_customers'
       qualify row_number() over (partition by company_id order by pos desc) = 1),
ar as (select * from nrec where metric = 'arpu' qualify row_number() over (partition by company_id order by pos desc) = 1)
select p.company_id, coalesce(nc.sigma, 0.1) as new_customers_sigma, coalesce(nc.rho, 0.6) as new_customers_rho,
       coalesce(ar.sigma, 0.05) as arpu_sigma
from (select distinct company_id from plan) p
left join nc on nc.company_id = p.company_id left join ar on ar.company_id = p.company_id""",
    "segment_churn_params": f"with {PLAN}, {_CHURN_REC} select * from params",
    "churn_hazard": f"with {_HAZARD} select * from hazard",
    "churn_risk_ranking": f"""with {_HAZARD}, {_TYPED},
live as (select customer_id, sum(mrr) as mrr_at_risk from typed
         where s is not null and s <= date '2026-12-31' and (end_date is null or (e is not null and e > date '2026-12-31'))
         group by customer_id),
ranked as (
  select h.company_id, row_number() over (partition by h.company_id
           order by h.probability desc, l.mrr_at_risk desc nulls last, h.customer_id) as risk_rank,
         h.customer_id, h.probability, l.mrr_at_risk
  from hazard h join live l on l.customer_id = h.customer_id
)
select * from ranked where risk_rank <= 100""",
    "annual_acquisition_goal": f"""with {PLAN}, {_TYPED},
opening as ({_OPEN_AT.format(days="select company_id, make_date(fiscal_year - 1, 12, 31) as day from plan")})
select p.company_id, p.fiscal_year, coalesce(o.opening, 0) as opening,
       case when p.customers_end is not null then
         greatest(0.0, p.customers_end - coalesce(o.opening, 0) + coalesce(o.opening, 0) * 0.15) end as goal
from plan p left join opening o on o.company_id = p.company_id and o.day = make_date(p.fiscal_year - 1, 12, 31)""",
    "monthly_pacing": f"""with {_SEAS}, {_TYPED},
share as (
  select company_id, month,
    case when sum(weight) over (partition by company_id order by month rows between current row and unbounded following) > 0
         then weight / sum(weight) over (partition by company_id order by month
                                         rows between current row and unbounded following) else 0.0 end as share
  from weights
),
pm as (select p.company_id, p.fiscal_year, p.customers_end, m.m::int as month,
              (make_date(p.fiscal_year, m.m::int, 1) - 1)::date as day
       from plan p, range(1, 13) m(m)),
opening as ({_OPEN_AT.format(days="select distinct company_id, day from pm")})
select pm.company_id, pm.fiscal_year, pm.month, coalesce(o.opening, 0) as opening,
       greatest(0.0, (pm.customers_end - coalesce(o.opening, 0)) * s.share
                     + coalesce(o.opening, 0) * (1 - pow(0.85, 1.0 / 12))) as target
from pm left join opening o on o.company_id = pm.company_id and o.day = pm.day
left join share s on s.company_id = pm.company_id and s.month = pm.month""",
    "price_score": f"""with {PLAN}, {_TYPED},
arpu as ({_arpu_sql('plan', True)})
select t.subscription_id, t.company_id, a.arpu,
  case when t.mrr > 0 and a.arpu > 0 then (ln(t.mrr) - (ln(a.arpu) - 0.05 * 0.05 / 2)) / 0.05 end as z,
  case when t.mrr > 0 and a.arpu > 0 then
    exp(-pow((ln(t.mrr) - (ln(a.arpu) - 0.05 * 0.05 / 2)) / 0.05, 2) / 2) / (t.mrr * 0.05 * sqrt(2 * pi())) end
    as density
from typed t left join arpu a on a.company_id = t.company_id and a.fiscal_year = year(t.s)
where t.s is not null""",
    "trend_forecast": f"""with {_FIT}
select f.company_id, f.ds, t.intercept + t.slope * (f.ds - t.first_ds) as yhat
from fut f join fit t on t.company_id = f.company_id""",
    "forecast_intervals": f"""with {_FIT},
p as (select f.company_id, f.ds, t.*, (f.ds - t.first_ds)::double as tt from fut f join fit t on t.company_id = f.company_id)
select company_id, ds, intercept + slope * tt as yhat,
  case when n >= 3 then intercept + slope * tt - 1.2815515655446004 * sqrt(greatest(0.0, syy - sxy * sxy / sxx) / (n - 2))
       * sqrt(1 + 1.0 / n + (tt - mean_t) * (tt - mean_t) / sxx) end as yhat_lower,
  case when n >= 3 then intercept + slope * tt + 1.2815515655446004 * sqrt(greatest(0.0, syy - sxy * sxy / sxx) / (n - 2))
       * sqrt(1 + 1.0 / n + (tt - mean_t) * (tt - mean_t) / sxx) end as yhat_upper
from p""",
    "holiday_effects": f"with {_FIT} select company_id, ds, holiday_names, effect from he",
    "revenue_forecast_writeback": f"with {_FIT} select * from fct",
    "consolidated_reporting_refresh": f"with {_REPORT} select * from report",
    "latest_period": f"""with {_REPORT}
select company_id, coalesce(max(case when scenario = 'ACT' then month_end end), max(month_end)) as as_of,
       max(case when scenario = 'ACT' then month_end end) is not null as has_act
from report group by company_id""",
    "group_consolidation": f"""with {_REPORT}
select scenario, month_end, count(distinct company_id) as companies, sum(customers) as customers, sum(mrr) as mrr,
       sum(arr) as arr from report group by all""",
    "report_years": f"with {_REPORT} select distinct company_id, year(month_end)::int as year from report",
    "year_filter": f"with {_REPORT} select * from report where year(month_end) in (2025, 2026)",
    "scenario_lookup": f"with {_REPORT} select * from report where month_end = date '2026-12-31' and scenario = 'BUD'",
    "end_of_plan_forecast": f"""with {_REPORT}
select company_id, month_end, arr from report where scenario = 'FCT'
qualify row_number() over (partition by company_id order by month_end desc) = 1""",
    "reprice_subscriptions": f"""with {PLAN}, {_TYPED},
rc as (
  select p.*, q.company_id is not null as has_prev, q.customers_end as prev_ce,
         coalesce(lag(p.regime) over (partition by p.company_id order by p.fiscal_year), 1.0) as prev_regime
  from plan p left join plan q on q.company_id = p.company_id and q.fiscal_year = p.fiscal_year - 1
  where p.regime is not null
),
first_change as (
  select company_id, make_date(fiscal_year, 1, 1) as d,
    case when revenue_target is null or customers_end is null or (has_prev and prev_ce is null) then null
         when ((case when has_prev then prev_ce else 0 end) + customers_end) / 2 > 0
         then revenue_target / (((case when has_prev then prev_ce else 0 end) + customers_end) / 2) / 12
         else 0.0 end as arpu
  from rc where regime > prev_regime
  qualify row_number() over (partition by company_id order by fiscal_year) = 1
),
kept as (select t.*, f.d, f.arpu, coalesce(t.s < f.d and (t.e is null or t.e > f.d), false) as spans
         from typed t left join first_change f on f.company_id = t.company_id
         where t.s is not null and (t.end_date is null or t.e is not null))
select subscription_id, customer_id, company_id, s as start_date, case when spans then d else e end as end_date,
       mrr, currency from kept
union all
select subscription_id || '_' || year(d)::varchar, customer_id, company_id, d, e, arpu, currency from kept where spans""",
})


def _nested(name: str) -> str:
    return f"({REFERENCE_SQL[name]})"


_SPLIT = f"""{SNAPSHOT},
ser as (select company_id, month_end as ds, total_mrr as y,
               case when month_end < date '2026-01-01' then 'train' else 'test' end as role
        from snapshot where total_mrr is not null and month_end <= date '2026-12-31'),
split as (select * from ser where company_id in (
  select company_id from ser group by company_id having sum(case when role = 'train' then 1 else 0 end) >= 24)),
trn as (select company_id, ds, y from split where role = 'train'),
t1 as (select *, min(ds) over (partition by company_id) as first_ds, max(ds) over (partition by company_id) as last_ds
       from trn),
a1 as (select company_id, first_ds, last_ds, avg((ds - first_ds)::double) as mean_t, avg(y) as mean_y
       from t1 group by all having count(distinct ds) >= 2),
f1 as (select t1.company_id, a1.first_ds, a1.last_ds,
         a1.mean_y - sum(((t1.ds - a1.first_ds) - a1.mean_t) * (t1.y - a1.mean_y))
           / sum(((t1.ds - a1.first_ds) - a1.mean_t) * ((t1.ds - a1.first_ds) - a1.mean_t)) * a1.mean_t as a,
         sum(((t1.ds - a1.first_ds) - a1.mean_t) * (t1.y - a1.mean_y))
           / sum(((t1.ds - a1.first_ds) - a1.mean_t) * ((t1.ds - a1.first_ds) - a1.mean_t)) as b
       from t1 join a1 on a1.company_id = t1.company_id group by t1.company_id, a1.first_ds, a1.last_ds, a1.mean_t, a1.mean_y),
rawidx as (select t1.company_id, month(t1.ds) as m, avg(t1.y / (f1.a + f1.b * (t1.ds - f1.first_ds))) as raw
           from t1 join f1 on f1.company_id = t1.company_id where f1.a + f1.b * (t1.ds - f1.first_ds) <> 0 group by all),
idx as (select r.company_id, r.m, r.raw / avg(r.raw) over (partition by r.company_id) as ix from rawidx r),
sfut as (select f1.*, last_day(date_trunc('month', last_ds) + to_months(s.k::int))::date as ds
         from f1, range(1, 13) s(k)),
sfc as (select sfut.company_id, sfut.ds, (a + b * (sfut.ds - first_ds)) * coalesce(idx.ix, 1.0) as yhat
        from sfut left join idx on idx.company_id = sfut.company_id and idx.m = month(sfut.ds))"""

_CUST_VAR = f"""{SNAPSHOT}, {BUDGET},
cv as (
  select s.company_id, year(s.month_end)::int as year, s.active_customers as act_cust, b.budget_customers as bud_cust,
         case when b.budget_customers <> 0 then (s.active_customers - b.budget_customers) / b.budget_customers end
           as pct_error
  from snapshot s join budget b
    on b.company_id = s.company_id and month(b.month_end) = 12 and b.fiscal_year = year(s.month_end)
  where month(s.month_end) = 12
),
ra as (select company_id, year(month_end)::int as year, sum(total_mrr) as rev from snapshot group by all),
rb as (select company_id, fiscal_year as year, sum(budget_mrr) as rev from budget group by all),
rv as (select ra.company_id, ra.year, ra.rev as act, rb.rev as bud,
              case when rb.rev <> 0 then (ra.rev - rb.rev) / rb.rev end as pct_error
       from ra join rb using (company_id, year)),
vr as (
  select company_id, 'customers' as check_kind, year, act_cust::double as actual, bud_cust as budget, pct_error,
         case when abs(pct_error) <= 0.01 then 'PASS' else 'FAIL' end as status from cv
  union all
  select company_id, 'revenue', year, act, bud, pct_error,
         case when abs(pct_error) <= 0.08 then 'PASS' else 'WARN' end from rv
)"""

_KPI = f"""{_REPORT},
lp as (select company_id, coalesce(max(case when scenario = 'ACT' then month_end end), max(month_end)) as as_of
       from report group by company_id),
act as (select r.* from report r join lp on lp.company_id = r.company_id and r.month_end = lp.as_of
        where r.scenario = 'ACT'),
bud as (select r.* from report r join lp on lp.company_id = r.company_id and r.month_end = lp.as_of
        where r.scenario = 'BUD'),
fe as (select company_id, arr from report where scenario = 'FCT'
       qualify row_number() over (partition by company_id order by month_end desc) = 1),
kpi as (
  select lp.company_id, lp.as_of, act.arr, act.mrr, act.customers,
    case when act.company_id is not null and bud.company_id is not null and bud.arr <> 0
         then (act.arr - bud.arr) / bud.arr end as arr_gap,
    case when act.company_id is not null and bud.company_id is not null
         then trunc(act.customers - bud.customers)::bigint end as customer_gap,
    fe.arr as fct_end_arr
  from lp left join act on act.company_id = lp.company_id left join bud on bud.company_id = lp.company_id
  left join fe on fe.company_id = lp.company_id
)"""

REFERENCE_SQL.update({
    "seasonal_forecast": f"with {_SPLIT} select * from sfc",
    "backtest_mape": f"""with {_SPLIT},
m as (select s.company_id, avg(abs(s.y - greatest(f.yhat, 0.0)) / s.y) as mape, count(*) as rows_used
      from split s join sfc f on f.company_id = s.company_id and f.ds = s.ds
      where s.role = 'test' and s.y <> 0 group by s.company_id)
select c.company_id, m.mape, coalesce(m.rows_used, 0) as rows_used
from (select distinct company_id from split) c left join m on m.company_id = c.company_id""",
    "daily_quota": f"""with pacing as {_nested('monthly_pacing')}
select company_id, d::date as day, target / day(last_day(make_date(fiscal_year, month, 1))) as quota
from pacing, range(make_date(fiscal_year, month, 1)::timestamp,
                   (last_day(make_date(fiscal_year, month, 1)) + 1)::timestamp, interval 1 day) t(d)""",
    "demand_momentum": f"""with {_SEAS},
s as (select company_id, (signup_ts at time zone 'UTC')::date as day from signups
      qualify row_number() over (partition by signup_id order by received_at, signup_ts, company_id,
        segment nulls first, channel_id nulls first, plan_id, mrr nulls first) = 1),
mo as (select company_id, year(day) as yr, month(day) as mth, count(*) as actual from s group by all),
yt as (select *, sum(actual) over (partition by company_id, yr) as year_total from mo),
ws as (select company_id, sum(weight) as wsum from weights group by all),
e as (select yt.company_id, yr * 12 + mth - 1 as idx,
             ln(actual / (year_total * coalesce(w.weight, 1.0) / coalesce(ws.wsum, 12.0))) as e
      from yt left join weights w on w.company_id = yt.company_id and w.month = yt.mth
      left join ws on ws.company_id = yt.company_id
      where actual > 0 and year_total * coalesce(w.weight, 1.0) / coalesce(ws.wsum, 12.0) > 0),
pr as (select a.company_id, a.e, b.e as prev from e a join e b on b.company_id = a.company_id and b.idx = a.idx - 1),
rh as (select company_id, count(*) as pairs, sum(e * prev) / sum(prev * prev) as rho from pr group by all)
select rh.company_id, rh.pairs, rh.rho, sqrt(avg((pr.e - rh.rho * pr.prev) * (pr.e - rh.rho * pr.prev))) as sigma
from rh join pr using (company_id) group by rh.company_id, rh.pairs, rh.rho""",
    "repriced_churned_snapshot": f"""with {MONTH_ENDS},
rp as {_nested('reprice_subscriptions')},
ch as (select customer_id, min(churn_date) as c from churn_events group by all),
closed as (select rp.*, coalesce(rp.end_date, ch.c) as e2 from rp left join ch on ch.customer_id = rp.customer_id)
select company_id, month_end, count(distinct customer_id) as active_customers, sum(mrr) as total_mrr,
       12 * sum(mrr) as total_arr
from closed join months on start_date <= month_end and (e2 is null or e2 > month_end)
group by all""",
    "budget_validation_report": f"with {_CUST_VAR} select * from vr",
    "validation_lines": f"""with {_CUST_VAR}
select company_id, check_kind, year,
  'Year ' || year || ': ACT=' ||
  case when check_kind = 'customers' then actual::bigint::varchar else printf('%.1f', actual / 1000) || 'k' end ||
  ', BUD=' || case when check_kind = 'customers' then printf('%.1f', budget) else printf('%.1f', budget / 1000) || 'k' end ||
  ', Err=' || case when pct_error is null then 'N/A' else printf('%.2f', pct_error * 100) || '%' end ||
  ' -> ' || status as line
from vr""",
    "executive_kpi_report": f"with {_KPI} select * from kpi",
    "kpi_labels": f"""with {_KPI}
select company_id,
  case when arr is null then 'N/A' else '€' || printf('%.2f', arr / 1e6) || 'M' end as arr_label,
  case when mrr is not null then '€' || printf('%.1f', mrr / 1000) || 'k' end as mrr_label,
  case when arr_gap is not null then printf('%.1f', arr_gap * 100) || '%' end as gap_label,
  case when fct_end_arr is not null then '€' || printf('%.2f', fct_end_arr / 1e6) || 'M' end as fct_label
from kpi""",
    "scenario_series": f"""with {_REPORT}
select company_id, month_end,
  max(case when scenario = 'ACT' then arr end) as arr_act, max(case when scenario = 'BUD' then arr end) as arr_bud,
  max(case when scenario = 'FCT' then arr end) as arr_fct,
  max(case when scenario = 'ACT' then customers end) as customers_act,
  max(case when scenario = 'BUD' then customers end) as customers_bud,
  max(case when scenario = 'FCT' then customers end) as customers_fct
from report group by all""",
    "ordered_report": f"with {_REPORT} select * from report order by company_id, month_end, scenario_id",
    "full_refresh_run": f"with {_REPORT} select * from report",
})


REFERENCE_SQL["mrr_movements"] = f"""with {LEDGER},
cm as (select company_id, customer_id, month_end, coalesce(sum(mrr), 0) as mrr from ledger group by all),
pairs as (
  select coalesce(c.company_id, p.company_id) as company_id, coalesce(c.month_end, last_day(p.month_end + interval 1 month)) as month_end,
         coalesce(c.mrr, 0) as cur, coalesce(p.mrr, 0) as prev, c.customer_id is not null as is_live, p.customer_id is not null as was_live
  from cm c full join cm p
    on p.company_id = c.company_id and p.customer_id = c.customer_id
   and last_day(p.month_end + interval 1 month) = c.month_end
),
k as (select *, cur - prev as delta,
        case when not was_live then 'new' when not is_live then 'churned' when cur - prev = 0 then 'flat'
             when cur - prev > 0 then 'expansion' else 'contraction' end as kind
      from pairs where month_end > date '2024-01-31' and month_end <= date '2028-12-31')
select company_id, month_end,
  coalesce(sum(delta) filter (where kind = 'new'), 0) as new_mrr,
  coalesce(sum(delta) filter (where kind = 'expansion'), 0) as expansion_mrr,
  coalesce(sum(delta) filter (where kind = 'contraction'), 0) as contraction_mrr,
  coalesce(sum(delta) filter (where kind = 'churned'), 0) as churned_mrr,
  sum(delta) as net_change,
  count(*) filter (where kind = 'new') as new_customers,
  count(*) filter (where kind = 'churned') as churned_customers
from k group by all"""

CUSTOMER_MONTHS = f"""{CURRENT_SUBS},
ch as (select customer_id, min(churn_date) as churned_on from churn_events group by all),
months as (select last_day(d::date) as month_end from range(timestamp '2023-01-01', timestamp '2029-01-01', interval 1 month) t(d)),
typed as (select company_id, c.customer_id, mrr, {_date('start_date')} as s,
                 case when end_date is null then coalesce(churned_on, date '9999-01-01') else {_date('end_date')} end as e
          from cur c left join ch on ch.customer_id = c.customer_id),
cm as (select company_id, customer_id, month_end, coalesce(sum(mrr::decimal(28,8)), 0) as mrr
       from typed join months on s <= month_end and e > month_end group by all)"""
REFERENCE_SQL["cohort_retention"] = f"""with {CUSTOMER_MONTHS},
first as (select company_id, customer_id, min(month_end) as cohort, min_by(mrr, month_end) as first_mrr from cm group by all),
own as (select company_id, cohort, count(*) as cohort_customers, sum(first_mrr) as cohort_mrr from first group by all),
sums as (select company_id, cohort, month_end, count(*) as customers, sum(mrr) as mrr, sum(least(mrr, first_mrr)) as kept_mrr
         from cm join first using (company_id, customer_id) group by all)
select o.company_id, o.cohort, m.month_end, cohort_customers, coalesce(customers, 0) as customers, cohort_mrr::double as cohort_mrr,
       coalesce(mrr, 0)::double as mrr, coalesce(kept_mrr, 0)::double as kept_mrr,
       coalesce(customers, 0) / cohort_customers as customer_retention,
       coalesce(mrr, 0)::double / nullif(cohort_mrr::double, 0) as net_retention,
       coalesce(kept_mrr, 0)::double / nullif(cohort_mrr::double, 0) as gross_retention
from own o join months m on m.month_end >= o.cohort
left join sums s on s.company_id = o.company_id and s.cohort = o.cohort and s.month_end = m.month_end"""

REFERENCE_SQL["unit_economics"] = f"""with {CUSTOMER_MONTHS},
{PLAN},
live as (select company_id, year(month_end) as fiscal_year, count(*) as live, sum(mrr)::double as mrr from cm group by all),
started as (select company_id, year(since) as fiscal_year, count(*) as n
            from (select company_id, customer_id, min(month_end) as since from cm group by all) group by all),
risk as (select p.company_id, year(last_day(p.month_end + interval 1 month)) as fiscal_year, count(*) as at_risk,
                count(*) filter (where c.customer_id is null) as lost
         from cm p left join cm c on c.company_id = p.company_id and c.customer_id = p.customer_id
          and c.month_end = last_day(p.month_end + interval 1 month) group by all),
r as (select l.company_id, l.fiscal_year, coalesce(n, 0) as new_customers, coalesce(lost, 0) as lost_customers,
             lost / nullif(at_risk, 0) as churn_rate, l.mrr / live as arpu, marketing_spend / nullif(n, 0) as cac, gross_margin
      from live l join plan p on p.company_id = l.company_id and p.fiscal_year = l.fiscal_year
      left join started s on s.company_id = l.company_id and s.fiscal_year = l.fiscal_year
      left join risk k on k.company_id = l.company_id and k.fiscal_year = l.fiscal_year
      where l.fiscal_year between 2024 and 2028)
select company_id, fiscal_year, new_customers, lost_customers, churn_rate, arpu, cac,
       cac / nullif(arpu * gross_margin, 0) as payback_months, arpu * gross_margin / nullif(churn_rate, 0) as lifetime_value
from r"""

REFERENCE_SQL["customer_revenue_history"] = f"""with {CURRENT_SUBS},
ch as (select customer_id, min(churn_date) as churned_on from churn_events group by all),
live as (select company_id, c.customer_id, coalesce(mrr, 0)::decimal(28,8) as mrr, {_date('start_date')} as s,
                case when end_date is null then coalesce(churned_on, date '9999-01-01') else {_date('end_date')} end as e
         from cur c left join ch on ch.customer_id = c.customer_id),
good as (select * from live where s is not null and e > s),
cuts as (select company_id, customer_id, s as day from good union select company_id, customer_id, e from good),
spans as (select *, lead(day) over (partition by company_id, customer_id order by day) as upto from cuts)
select p.company_id, p.customer_id, p.day as valid_from, nullif(p.upto, date '9999-01-01') as valid_to,
       count(*) as subscriptions, round(sum(g.mrr), 2)::double as mrr
from spans p join good g on g.company_id = p.company_id and g.customer_id = p.customer_id and g.s <= p.day and g.e > p.day
group by all"""

REFERENCE_SQL["revenue_assurance"] = f"""with {LEDGER},
ch as (select customer_id, min(churn_date) as churned_on from churn_events group by all),
known as (select distinct customer_id as k from subscribers),
newer as (select distinct company_id, customer_id, month_end, regexp_extract(subscription_id, '^(.*)_[0-9]{{4}}$', 1) as older
          from ledger where regexp_full_match(subscription_id, '.*_[0-9]{{4}}')),
found as (select l.*, case when churned_on <= l.month_end then 'cancelled' when k is null then 'unknown_customer'
                           when older is not null then 'superseded' when mrr is null or mrr <= 0 then 'bad_price' else 'sound' end as finding
          from ledger l left join ch on ch.customer_id = l.customer_id left join known on k = l.customer_id
          left join newer n on n.company_id = l.company_id and n.customer_id = l.customer_id and n.month_end = l.month_end
                           and n.older = l.subscription_id)
select company_id, month_end, finding, count(*) as subscriptions, count(distinct customer_id) as customers, coalesce(sum(mrr), 0) as mrr
from found group by all"""

REFERENCE_SQL["plan_gap_drivers"] = f"""with {CUSTOMER_MONTHS},
{PLAN},
ends as (select company_id, customer_id, year(month_end) as y, mrr from cm where month(month_end) = 12),
sides as (select coalesce(c.company_id, o.company_id) as company_id, coalesce(c.y, o.y + 1) as y,
                 count(o.customer_id) as opening, count(c.customer_id) as closing,
                 count(*) filter (where o.customer_id is null) as gained, count(*) filter (where c.customer_id is null) as lost,
                 coalesce(sum(c.mrr), 0)::double as mrr
          from ends c full join ends o on o.company_id = c.company_id and o.customer_id = c.customer_id and o.y = c.y - 1 group by all),
r as (select p.company_id, p.fiscal_year, coalesce(s.mrr, 0) as actual_mrr, p.revenue_target / 12 as planned_mrr, p.customers_end,
             p.revenue_target / 12 / nullif(p.customers_end, 0) as unit, coalesce(opening, 0) as opening, coalesce(closing, 0) as closing,
             coalesce(gained, 0) as gained, coalesce(lost, 0) as lost,
             case when q.company_id is null then coalesce(opening, 0) else q.customers_end end as planned_opening
      from plan p left join plan q on q.company_id = p.company_id and q.fiscal_year = p.fiscal_year - 1
      left join sides s on s.company_id = p.company_id and s.y = p.fiscal_year where p.fiscal_year between 2024 and 2028)
select company_id, fiscal_year, actual_mrr, planned_mrr, (opening - planned_opening) * unit as opening_effect,
       (gained - (customers_end - planned_opening + 0.15 * planned_opening)) * unit as gained_effect,
       (0.15 * planned_opening - lost) * unit as lost_effect, actual_mrr - unit * closing as price_effect
from r"""
