"""The cleaning and KPI rules restated as standalone DuckDB SQL over the raw tables.

Tests run these against the same Parquet tables (registered as views under
their table names) and compare the results with the Spark operators. The
SQL is written independently of the DataFrame code: window `row_number` for
deduplication, a line-level join for the fan-out, and integer arithmetic in
hundredths for every rounded ratio, since DuckDB's decimal division returns
a double.
"""

from __future__ import annotations

_INT = "[+-]?[0-9]+"
_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _int(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}, ' '), '{_INT}') THEN TRY_CAST(trim({c}, ' ') AS INTEGER) END"


def _dec(c: str, p: int = 10, s: int = 2) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}, ' '), '{_NUM}') "
            f"THEN TRY_CAST(trim({c}, ' ') AS DECIMAL({p},{s})) END")


def _date(c: str, second: str) -> str:
    return (f"COALESCE(CAST(try_strptime(trim({c}, ' '), '%Y-%m-%d') AS DATE), "
            f"CAST(try_strptime(trim({c}, ' '), '{second}') AS DATE))")


def _norm(c: str) -> str:
    return f"upper(trim({c}, ' '))"


def _flag(c: str) -> str:
    return f"CASE WHEN {_norm(c)} IN ('YES', 'Y', '1', 'TRUE') THEN 'YES' ELSE 'NO' END"


def _rdiv(a: str, b: str) -> str:
    """a ÷ b for integers, rounded half away from zero, returned as hundredths → decimal(10,2)."""
    d = f"NULLIF({b}, 0)"
    return (f"CAST(CAST(sign({a}) * sign({d}) * ((2 * abs({a}) + abs({d})) // (2 * abs({d}))) AS DECIMAL(38,0))"
            f" * 0.01 AS DECIMAL(10,2))")


def _hundredths(x: str) -> str:
    return f"CAST(({x}) * 100 AS HUGEINT)"


def _mean(x: str) -> str:
    return _rdiv(f"CAST(sum({x}) * 100 AS HUGEINT)", f"count({x})")


CLEAN_EMPLOYEES_SQL = f"""
WITH typed AS (
  SELECT {_int('employee_id')} AS employee_id, {_norm('first_name')} AS first_name,
         {_norm('last_name')} AS last_name, COALESCE(position, 'N/A') AS position,
         CASE WHEN {_norm('department')} LIKE '%APLL%' THEN 'APPLIANCES'
              WHEN {_norm('department')} LIKE '%MOBL%' THEN 'MOBILE' ELSE {_norm('department')} END AS department,
         store, {_date('hire_date', '%d-%m-%Y')} AS hire_date, COALESCE(hourly_rate, 'N/A') AS hourly_rate,
         employment_type, manager_id
  FROM raw_employees),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY first_name, last_name, hire_date
    ORDER BY employee_id ASC NULLS FIRST, position ASC NULLS FIRST, department ASC NULLS FIRST,
             store ASC NULLS FIRST, hourly_rate ASC NULLS FIRST, employment_type ASC NULLS FIRST,
             manager_id ASC NULLS FIRST) AS rn
  FROM typed)
SELECT employee_id, first_name, last_name, position, department, store, hire_date, hourly_rate,
       employment_type, manager_id
FROM ranked WHERE rn = 1 AND employee_id IS NOT NULL
"""

CLEAN_PRODUCTS_SQL = f"""
WITH typed AS (
  SELECT {_int('product_id')} AS product_id, {_norm('product_name')} AS product_name,
         {_norm('category')} AS category, {_norm('brand')} AS brand, {_dec('price')} AS price,
         {_flag('protection_eligible')} AS protection_eligible,
         {_dec("replace(trim(margin_pct, ' '), chr(13), '')", 5, 2)} AS margin_pct
  FROM raw_products WHERE product_name IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_name
    ORDER BY product_id ASC NULLS FIRST, category ASC NULLS FIRST, brand ASC NULLS FIRST,
             price ASC NULLS FIRST, protection_eligible ASC NULLS FIRST, margin_pct ASC NULLS FIRST) AS rn
  FROM typed)
SELECT product_id, product_name, category, brand, price, protection_eligible, margin_pct
FROM ranked WHERE rn = 1 AND product_id IS NOT NULL
"""

_TX_TYPED = f"""
  SELECT {_int('record_id')} AS record_id, {_int('employee_id')} AS employee_id, {_int('year')} AS year,
         {_int('month_num')} AS month_num, {_norm('month_name')} AS month_name,
         {_date('sale_date', '%d/%m/%Y')} AS sale_date, {_int('hours_worked')} AS hours_worked,
         {_int('product_id')} AS product_id, {_norm('product_name')} AS product_name,
         {_dec('sale_amount')} AS sale_amount, {_int('quantity')} AS quantity,
         {_flag('protection_eligible')} AS protection_eligible,
         {_int('protection_plan_sold')} AS protection_plan_sold, {_int('membership_sold')} AS membership_sold,
         {_int('service_sold')} AS service_sold, {_int('is_return')} AS is_return, store
  FROM raw_pos_transactions
"""

CLEAN_TRANSACTIONS_SQL = f"""
WITH typed AS ({_TX_TYPED}),
valid AS (SELECT * FROM typed WHERE employee_id IS NOT NULL AND sale_amount IS NOT NULL AND sale_amount <> 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY record_id, employee_id, sale_date, product_id
    ORDER BY year ASC NULLS FIRST, month_num ASC NULLS FIRST, month_name ASC NULLS FIRST,
             hours_worked ASC NULLS FIRST, product_name ASC NULLS FIRST, sale_amount ASC NULLS FIRST,
             quantity ASC NULLS FIRST, protection_eligible ASC NULLS FIRST,
             protection_plan_sold ASC NULLS FIRST, membership_sold ASC NULLS FIRST,
             service_sold ASC NULLS FIRST, is_return ASC NULLS FIRST, store ASC NULLS FIRST) AS rn
  FROM valid)
SELECT record_id, employee_id, year, month_num, month_name, sale_date, hours_worked, product_id, product_name,
       sale_amount, quantity, protection_eligible, protection_plan_sold, membership_sold, service_sold,
       is_return, store
FROM ranked WHERE rn = 1
"""

_EMPLOYEE_MONTHLY_BODY = f"""
  SELECT t.month_num, t.year, t.employee_id, e.first_name, e.last_name, e.employment_type, e.position,
         e.department,
         max(t.hours_worked) AS hours_worked,
         CAST(sum(t.sale_amount) AS DECIMAL(20,2)) AS total_sales,
         {_rdiv(_hundredths("sum(CASE WHEN t.is_return = 0 THEN t.sale_amount ELSE 0 END)"), "max(t.hours_worked)")}
           AS sales_per_hour,
         COALESCE({_rdiv("10000 * CAST(sum(t.protection_plan_sold) AS HUGEINT)",
                         "sum(CASE WHEN t.protection_eligible = 'YES' THEN 1 ELSE 0 END)")}, 0) AS protection_attach_rate,
         {_rdiv("10000 * CAST(sum(t.membership_sold) AS HUGEINT)", "count(t.quantity)")} AS membership_attach,
         {_rdiv("10000 * CAST(sum(t.service_sold) AS HUGEINT)", "count(t.quantity)")} AS service_attach_rate,
         {_rdiv("10000 * CAST(sum(t.is_return) AS HUGEINT)", "count(t.quantity)")} AS returns_rate
  FROM ({CLEAN_TRANSACTIONS_SQL}) t JOIN ({CLEAN_EMPLOYEES_SQL}) e ON t.employee_id = e.employee_id
  GROUP BY t.month_num, t.year, t.employee_id, e.first_name, e.last_name, e.employment_type, e.position,
           e.department
"""

EMPLOYEE_MONTHLY_SQL = _EMPLOYEE_MONTHLY_BODY

PRODUCT_PERFORMANCE_SQL = f"""
SELECT year, month_num, product_id, product_name,
       CAST(sum(sale_amount) AS DECIMAL(20,2)) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(CASE WHEN protection_eligible = 'YES' THEN 1 ELSE 0 END) AS BIGINT) AS total_eligible_units,
       CAST(sum(protection_plan_sold) AS BIGINT) AS total_protection_sold,
       COALESCE({_rdiv("10000 * CAST(sum(protection_plan_sold) AS HUGEINT)",
                       "sum(CASE WHEN protection_eligible = 'YES' THEN 1 ELSE 0 END)")}, 0) AS protection_attach_rate,
       {_rdiv("10000 * CAST(sum(is_return) AS HUGEINT)", "sum(quantity)")} AS returns_rate
FROM ({CLEAN_TRANSACTIONS_SQL}) t
GROUP BY year, month_num, product_id, product_name
"""


def _rollup(keys: str, total: str) -> str:
    return f"""
SELECT {keys}, CAST(count(DISTINCT employee_id) AS BIGINT) AS employee_count,
       CAST(sum(total_sales) AS DECIMAL(20,2)) AS {total},
       {_mean('sales_per_hour')} AS avg_sales_per_hour,
       {_mean('protection_attach_rate')} AS avg_protection_attach_rate,
       {_mean('membership_attach')} AS avg_membership_attach,
       {_mean('service_attach_rate')} AS avg_service_attach_rate,
       {_mean('returns_rate')} AS avg_returns_rate
FROM ({_EMPLOYEE_MONTHLY_BODY}) m
GROUP BY {keys}
"""


DEPARTMENT_SUMMARY_SQL = _rollup("year, month_num, department", "department_total_sales")
STORE_MONTHLY_SQL = _rollup("year, month_num", "store_total_sales")

_HISTORY = ("PARTITION BY employee_id ORDER BY year ASC NULLS FIRST, month_num ASC NULLS FIRST, "
            "first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, employment_type ASC NULLS FIRST, "
            "position ASC NULLS FIRST, department ASC NULLS FIRST")


def _trend_triple(m: str, prev: str, typ: str) -> str:
    return (f"{m}, lag({m}) OVER ({_HISTORY}) AS {prev}, "
            f"CAST({m} - lag({m}) OVER ({_HISTORY}) AS {typ}) AS chg_{m}")


EMPLOYEE_TREND_SQL = f"""
SELECT year, month_num, employee_id, first_name, last_name, department,
       {_trend_triple('total_sales', 'prev_total_sales', 'DECIMAL(20,2)')},
       {_trend_triple('sales_per_hour', 'prev_sales_per_hr', 'DECIMAL(10,2)')},
       {_trend_triple('protection_attach_rate', 'prev_protection_attach_rate', 'DECIMAL(10,2)')},
       {_trend_triple('service_attach_rate', 'prev_service_attach_rate', 'DECIMAL(10,2)')},
       {_trend_triple('membership_attach', 'prev_membership_attach', 'DECIMAL(10,2)')},
       {_trend_triple('returns_rate', 'prev_returns_rate', 'DECIMAL(10,2)')}
FROM ({_EMPLOYEE_MONTHLY_BODY}) m
"""


def _peer_rank(m: str) -> str:
    n = "greatest(count(*) OVER (PARTITION BY year, month_num) - 1, 1)"
    r = f"rank() OVER (PARTITION BY year, month_num ORDER BY {m} ASC NULLS FIRST)"
    return f"((200 * ({r} - 1) + {n}) // (2 * {n})) / 100.0"


COACHING_TARGETS_SQL = f"""
WITH m AS ({_EMPLOYEE_MONTHLY_BODY}),
r AS (
  SELECT *, {_peer_rank('sales_per_hour')} AS sales_per_hour_rank,
         {_peer_rank('protection_attach_rate')} AS protection_attach_rank,
         lag(sales_per_hour) OVER ({_HISTORY}) AS prev_mth_sales_per_hour,
         lag(protection_attach_rate) OVER ({_HISTORY}) AS prev_mth_protection_attach
  FROM m)
SELECT year, month_num, employee_id, first_name, last_name, position, department, sales_per_hour,
       CAST(sales_per_hour_rank AS DOUBLE) AS sales_per_hour_rank, prev_mth_sales_per_hour,
       CAST(sales_per_hour - prev_mth_sales_per_hour AS DECIMAL(10,2)) AS sales_per_hour_change,
       protection_attach_rate, CAST(protection_attach_rank AS DOUBLE) AS protection_attach_rank,
       prev_mth_protection_attach,
       CAST(protection_attach_rate - prev_mth_protection_attach AS DECIMAL(10,2)) AS protection_change,
       CASE WHEN protection_attach_rate - prev_mth_protection_attach < 0 THEN 'Declining'
            WHEN protection_attach_rate - prev_mth_protection_attach > 0 THEN 'Improving'
            ELSE 'Stable' END AS attach_trend,
       'High seller - Low attach' AS coaching_reason
FROM r
WHERE sales_per_hour_rank >= 0.70 AND protection_attach_rank <= 0.30 AND protection_attach_rate > 0
"""

ORPHAN_SALES_SQL = f"""
SELECT year, month_num, employee_id, CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(sale_amount) AS DECIMAL(20,2)) AS total_sales
FROM ({CLEAN_TRANSACTIONS_SQL}) t
WHERE employee_id NOT IN (SELECT employee_id FROM ({CLEAN_EMPLOYEES_SQL}) e)
GROUP BY year, month_num, employee_id
"""

_STORE = "NULLIF(trim(replace(store, chr(13), ''), ' '), '')"

DAILY_STORE_SALES_SQL = f"""
SELECT {_STORE} AS store, sale_date, CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(sale_amount) AS DECIMAL(20,2)) AS total_sales,
       CAST(count(*) FILTER (WHERE is_return = 1) AS BIGINT) AS return_lines
FROM ({CLEAN_TRANSACTIONS_SQL}) t
WHERE sale_date IS NOT NULL
GROUP BY 1, 2
"""

RETURNS_BY_PRODUCT_SQL = f"""
SELECT product_id,
       CAST(count(*) FILTER (WHERE is_return = 1) AS BIGINT) AS return_lines,
       CAST(count(*) FILTER (WHERE is_return = 0) AS BIGINT) AS sold_lines,
       CAST(COALESCE(sum(quantity) FILTER (WHERE is_return = 1), 0) AS BIGINT) AS returned_units,
       CAST(COALESCE(sum(sale_amount) FILTER (WHERE is_return = 1), 0) AS DECIMAL(20,2)) AS return_value,
       {_rdiv("10000 * CAST(count(*) FILTER (WHERE is_return = 1) AS HUGEINT)",
              "count(*) FILTER (WHERE is_return IN (0, 1))")} AS return_line_pct
FROM ({CLEAN_TRANSACTIONS_SQL}) t
GROUP BY product_id
"""


def _rdiv_to(a: str, b: str, out: str) -> str:
    """As _rdiv, landing in `out`."""
    d = f"NULLIF({b}, 0)"
    return (f"CAST(CAST(sign({a}) * sign({d}) * ((2 * abs({a}) + abs({d})) // (2 * abs({d}))) AS DECIMAL(38,0))"
            f" * 0.01 AS {out})")


_WITH_CLEAN = f"""WITH tx AS ({CLEAN_TRANSACTIONS_SQL}), emp AS ({CLEAN_EMPLOYEES_SQL}),
m AS ({_EMPLOYEE_MONTHLY_BODY})"""
_PROD = f"prod AS ({CLEAN_PRODUCTS_SQL})"

STORE_LOCATION_MONTHLY_SQL = f"""
{_WITH_CLEAN}
SELECT {_STORE} AS store, year, month_num, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(DISTINCT employee_id) AS BIGINT) AS seller_count,
       CAST(sum(sale_amount) AS DECIMAL(20,2)) AS total_sales,
       COALESCE({_rdiv("10000 * CAST(sum(protection_plan_sold) AS HUGEINT)",
                       "count(*) FILTER (WHERE protection_eligible = 'YES')")}, 0) AS protection_attach_rate,
       {_rdiv("10000 * CAST(sum(is_return) AS HUGEINT)", "count(quantity)")} AS returns_rate
FROM tx GROUP BY 1, 2, 3
"""

CATEGORY_MONTHLY_SQL = f"""
{_WITH_CLEAN}, {_PROD},
cat AS (SELECT product_id, min(category) AS category FROM prod GROUP BY product_id)
SELECT t.year, t.month_num, c.category, CAST(count(DISTINCT t.product_id) AS BIGINT) AS product_count,
       CAST(sum(t.sale_amount) AS DECIMAL(20,2)) AS total_sales, CAST(sum(t.quantity) AS BIGINT) AS total_quantity,
       CAST(count(*) FILTER (WHERE t.protection_eligible = 'YES') AS BIGINT) AS eligible_lines,
       CAST(sum(t.protection_plan_sold) AS BIGINT) AS protection_sold,
       COALESCE({_rdiv("10000 * CAST(sum(t.protection_plan_sold) AS HUGEINT)",
                       "count(*) FILTER (WHERE t.protection_eligible = 'YES')")}, 0) AS protection_attach_rate
FROM tx t LEFT JOIN cat c ON t.product_id = c.product_id
GROUP BY 1, 2, 3
"""

BRAND_MARGIN_MONTHLY_SQL = f"""
{_WITH_CLEAN}, {_PROD},
dim AS (SELECT product_id, brand, margin_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name ASC NULLS FIRST, brand ASC NULLS FIRST,
                                margin_pct ASC NULLS FIRST) AS rn FROM prod) WHERE rn = 1),
g AS (
  SELECT t.year, t.month_num, d.brand, sum(t.sale_amount) AS total_sales,
         sum(t.sale_amount) FILTER (WHERE d.margin_pct IS NOT NULL) AS margin_sales,
         CAST(sum(t.sale_amount * d.margin_pct * 10000) FILTER (WHERE d.margin_pct IS NOT NULL) AS HUGEINT) AS m4
  FROM tx t LEFT JOIN dim d ON t.product_id = d.product_id GROUP BY 1, 2, 3),
e AS (SELECT *, {_rdiv_to("m4", "10000", "DECIMAL(20,2)")} AS estimated_margin FROM g)
SELECT year, month_num, brand, CAST(total_sales AS DECIMAL(20,2)) AS total_sales,
       CAST(margin_sales AS DECIMAL(20,2)) AS margin_sales, estimated_margin,
       {_rdiv("10000 * " + _hundredths("estimated_margin"), _hundredths("margin_sales"))} AS margin_rate
FROM e
"""

TOP_SELLERS_PER_MONTH_SQL = f"""
{_WITH_CLEAN}
SELECT * FROM (
  SELECT month_num, year, employee_id, first_name, last_name, employment_type, position, department, total_sales,
         CAST(rank() OVER (PARTITION BY year, month_num ORDER BY total_sales DESC) AS INTEGER) AS sales_rank
  FROM m WHERE year IS NOT NULL AND month_num IS NOT NULL AND total_sales IS NOT NULL)
WHERE sales_rank <= 10
"""

TOP_PRODUCTS_PER_MONTH_SQL = f"""
SELECT * FROM (
  SELECT year, month_num, product_id, product_name, total_sales, total_quantity,
         CAST(rank() OVER (PARTITION BY year, month_num ORDER BY total_sales DESC) AS INTEGER) AS sales_rank
  FROM ({PRODUCT_PERFORMANCE_SQL}) p
  WHERE year IS NOT NULL AND month_num IS NOT NULL AND product_id IS NOT NULL AND total_sales IS NOT NULL)
WHERE sales_rank <= 10
"""

EMPLOYEE_ROLLING_THREE_MONTHS_SQL = f"""
{_WITH_CLEAN}
SELECT a.month_num, a.year, a.employee_id, a.first_name, a.last_name, a.employment_type, a.position, a.department,
       a.total_sales, CAST(sum(b.total_sales) AS DECIMAL(20,2)) AS rolling_3m_sales,
       CAST(count(*) AS INTEGER) AS months_present
FROM m a JOIN m b
  ON a.employee_id = b.employee_id AND a.first_name IS NOT DISTINCT FROM b.first_name
 AND a.last_name IS NOT DISTINCT FROM b.last_name AND a.employment_type IS NOT DISTINCT FROM b.employment_type
 AND a.position IS NOT DISTINCT FROM b.position AND a.department IS NOT DISTINCT FROM b.department
 AND (a.year * 12 + a.month_num) - (b.year * 12 + b.month_num) BETWEEN 0 AND 2
WHERE a.year IS NOT NULL AND a.month_num IS NOT NULL
GROUP BY ALL
"""

STORE_YEAR_OVER_YEAR_SQL = f"""
WITH s AS ({STORE_MONTHLY_SQL})
SELECT c.year, c.month_num, c.store_total_sales, p.store_total_sales AS prior_year_sales,
       CAST(c.store_total_sales - p.store_total_sales AS DECIMAL(20,2)) AS yoy_change,
       {_rdiv("10000 * " + _hundredths("c.store_total_sales - p.store_total_sales"),
              _hundredths("p.store_total_sales"))} AS yoy_pct
FROM s c LEFT JOIN s p ON p.year = c.year - 1 AND p.month_num = c.month_num
WHERE c.year IS NOT NULL AND c.month_num IS NOT NULL
"""

DEPARTMENT_MONTH_OVER_MONTH_SQL = f"""
WITH d AS ({DEPARTMENT_SUMMARY_SQL}),
l AS (SELECT *, lag(department_total_sales) OVER w AS prev_total_sales,
             lag(avg_sales_per_hour) OVER w AS prev_avg_sales_per_hour
      FROM d WINDOW w AS (PARTITION BY department ORDER BY year ASC NULLS FIRST, month_num ASC NULLS FIRST))
SELECT year, month_num, department, department_total_sales, prev_total_sales,
       CAST(department_total_sales - prev_total_sales AS DECIMAL(20,2)) AS chg_total_sales,
       avg_sales_per_hour, prev_avg_sales_per_hour,
       CAST(avg_sales_per_hour - prev_avg_sales_per_hour AS DECIMAL(10,2)) AS chg_avg_sales_per_hour,
       CASE WHEN department_total_sales - prev_total_sales < 0 THEN 'Declining'
            WHEN department_total_sales - prev_total_sales > 0 THEN 'Improving' ELSE 'Stable' END AS sales_trend
FROM l
"""

DEPARTMENT_SHARE_OF_STORE_SQL = f"""
WITH d AS ({DEPARTMENT_SUMMARY_SQL}), s AS ({STORE_MONTHLY_SQL})
SELECT d.year, d.month_num, d.department, d.department_total_sales, s.store_total_sales,
       {_rdiv("10000 * " + _hundredths("d.department_total_sales"), _hundredths("s.store_total_sales"))} AS share_pct
FROM d LEFT JOIN s ON d.year IS NOT DISTINCT FROM s.year AND d.month_num IS NOT DISTINCT FROM s.month_num
"""

EMPLOYEE_TENURE_COHORTS_SQL = f"""
{_WITH_CLEAN},
j AS (SELECT t.year, t.month_num, t.employee_id, t.sale_amount, e.hire_date, make_date(t.year, t.month_num, 1) AS p
      FROM tx t JOIN emp e ON t.employee_id = e.employee_id
      WHERE t.year IS NOT NULL AND t.month_num IS NOT NULL)
SELECT year, month_num,
       CAST(CASE WHEN hire_date IS NULL OR hire_date > p THEN NULL ELSE date_sub('year', hire_date, p) END AS INTEGER)
         AS tenure_years,
       CAST(count(DISTINCT employee_id) AS BIGINT) AS employee_count,
       CAST(sum(sale_amount) AS DECIMAL(20,2)) AS total_sales
FROM j GROUP BY 1, 2, 3
"""

_LINKS = f"""links AS (SELECT DISTINCT employee_id, mgr AS manager_id FROM (
  SELECT employee_id, {_int("replace(manager_id, chr(13), '')")} AS mgr FROM emp)
  WHERE mgr IS NOT NULL AND mgr <> employee_id)"""

MANAGER_TEAM_MONTHLY_SQL = f"""
{_WITH_CLEAN}, {_LINKS}
SELECT l.manager_id, m.year, m.month_num, CAST(count(DISTINCT m.employee_id) AS BIGINT) AS team_size,
       CAST(sum(m.total_sales) AS DECIMAL(20,2)) AS team_total_sales, {_mean('m.sales_per_hour')} AS avg_sales_per_hour
FROM m JOIN links l ON m.employee_id = l.employee_id
GROUP BY 1, 2, 3
"""

PAYROLL_EFFICIENCY_SQL = f"""
{_WITH_CLEAN},
g AS (
  SELECT t.month_num, t.year, t.employee_id, e.first_name, e.last_name, e.employment_type, e.position, e.department,
         {_dec('e.hourly_rate')} AS hourly_rate, max(t.hours_worked) AS hours_worked,
         CAST(sum(t.sale_amount) AS DECIMAL(20,2)) AS total_sales
  FROM tx t JOIN emp e ON t.employee_id = e.employee_id GROUP BY ALL),
w AS (SELECT *, CAST(hours_worked * hourly_rate AS DECIMAL(20,2)) AS wage_cost FROM g)
SELECT *, {_rdiv("100 * " + _hundredths("total_sales"), _hundredths("wage_cost"))} AS sales_per_wage FROM w
"""

EMPLOYMENT_TYPE_MONTHLY_SQL = f"""
{_WITH_CLEAN}
SELECT year, month_num, {_norm('employment_type')} AS employment_type,
       CAST(count(DISTINCT employee_id) AS BIGINT) AS employee_count,
       CAST(sum(total_sales) AS DECIMAL(20,2)) AS total_sales, {_mean('sales_per_hour')} AS avg_sales_per_hour,
       {_mean('protection_attach_rate')} AS avg_protection_attach_rate, {_mean('returns_rate')} AS avg_returns_rate
FROM m GROUP BY 1, 2, 3
"""

ATTACH_FUNNEL_SQL = f"""
{_WITH_CLEAN}
SELECT t.year, t.month_num, e.department, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(*) FILTER (WHERE t.protection_eligible = 'YES') AS BIGINT) AS eligible_lines,
       CAST(sum(t.protection_plan_sold) AS BIGINT) AS protection_sold,
       CAST(count(*) FILTER (WHERE t.protection_plan_sold = 1 OR t.membership_sold = 1 OR t.service_sold = 1)
            AS BIGINT) AS any_addon_lines,
       {_rdiv("10000 * count(*) FILTER (WHERE t.protection_plan_sold = 1 OR t.membership_sold = 1 OR t.service_sold = 1)",
              "count(*)")} AS any_addon_pct
FROM tx t JOIN emp e ON t.employee_id = e.employee_id
GROUP BY 1, 2, 3
"""

WEEKDAY_PROFILE_SQL = f"""
SELECT store, CAST(isodow(sale_date) AS INTEGER) AS weekday, CAST(count(*) AS BIGINT) AS trading_days,
       CAST(sum(total_sales) AS DECIMAL(20,2)) AS total_sales,
       {_rdiv_to(_hundredths("sum(total_sales)"), "count(*)", "DECIMAL(20,2)")} AS avg_daily_sales
FROM ({DAILY_STORE_SALES_SQL}) d GROUP BY 1, 2
"""

STORE_DEPARTMENT_CUBE_SQL = f"""
{_WITH_CLEAN}
SELECT t.year, t.month_num, {_STORE.replace('store', 't.store')} AS store, e.department,
       grouping({_STORE.replace('store', 't.store')}) = 1 AS all_stores, grouping(e.department) = 1 AS all_departments,
       CAST(count(*) AS BIGINT) AS line_count, CAST(sum(t.sale_amount) AS DECIMAL(20,2)) AS total_sales
FROM tx t JOIN emp e ON t.employee_id = e.employee_id
GROUP BY t.year, t.month_num, GROUPING SETS (({_STORE.replace('store', 't.store')}, e.department),
         ({_STORE.replace('store', 't.store')}), (e.department), ())
"""

DUPLICATE_TRANSACTION_GROUPS_SQL = f"""
WITH typed AS ({_TX_TYPED}),
valid AS (SELECT * FROM typed WHERE employee_id IS NOT NULL AND sale_amount IS NOT NULL AND sale_amount <> 0),
v AS (SELECT record_id, employee_id, sale_date, product_id, count(*) AS n FROM valid GROUP BY ALL)
SELECT record_id, employee_id, sale_date, product_id, CAST(sum(n) AS BIGINT) AS line_count,
       CAST(count(*) AS BIGINT) AS version_count, count(*) > 1 AS conflicting
FROM (SELECT record_id, employee_id, sale_date, product_id, year, month_num, month_name, hours_worked, product_name,
             sale_amount, quantity, protection_eligible, protection_plan_sold, membership_sold, service_sold,
             is_return, store, count(*) AS n FROM valid GROUP BY ALL) x
GROUP BY record_id, employee_id, sale_date, product_id
HAVING sum(n) >= 2
"""

PERIOD_DATE_MISMATCH_SQL = f"""
SELECT year, month_num, CAST(year(sale_date) AS INTEGER) AS sale_year, CAST(month(sale_date) AS INTEGER) AS sale_month,
       CAST(count(*) AS BIGINT) AS line_count, CAST(sum(sale_amount) AS DECIMAL(20,2)) AS total_sales
FROM ({CLEAN_TRANSACTIONS_SQL}) t
WHERE year IS NOT NULL AND month_num IS NOT NULL AND sale_date IS NOT NULL
  AND (year <> year(sale_date) OR month_num <> month(sale_date))
GROUP BY 1, 2, 3, 4
"""

SHARED_EMPLOYEE_IDS_SQL = f"""
{_WITH_CLEAN}
SELECT e.employee_id, CAST(e.n AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM tx WHERE tx.employee_id = e.employee_id) AS BIGINT) AS line_count
FROM (SELECT employee_id, count(*) AS n FROM emp GROUP BY 1 HAVING count(*) >= 2) e
"""

DEPARTMENT_VALUE_MAP_SQL = f"""
SELECT department AS raw_department,
       CASE WHEN {_norm('department')} LIKE '%APLL%' THEN 'APPLIANCES'
            WHEN {_norm('department')} LIKE '%MOBL%' THEN 'MOBILE' ELSE {_norm('department')} END AS department,
       CAST(count(*) AS BIGINT) AS row_count
FROM raw_employees GROUP BY raw_department
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH f AS (SELECT {_STORE} AS store, {_date('sale_date', '%d/%m/%Y')} AS d, received_at FROM raw_pos_feed),
g AS (SELECT store, d, CAST(floor((epoch_us(received_at) - epoch_us(CAST(d AS TIMESTAMP))) / 86400000000.0)
                           AS INTEGER) AS delay FROM f WHERE d IS NOT NULL)
SELECT store, CAST(year(d) AS INTEGER) AS sale_year, CAST(month(d) AS INTEGER) AS sale_month,
       CAST(count(*) AS BIGINT) AS line_count, CAST(count(*) FILTER (WHERE delay >= 2) AS BIGINT) AS late_lines,
       max(delay) AS max_delay_days
FROM g GROUP BY 1, 2, 3
"""

FEED_FILE_AUDIT_SQL = f"""
WITH f AS (
  SELECT *, min(feed_offset) OVER (PARTITION BY record_id, employee_id, year, month_num, month_name, sale_date,
         hours_worked, product_id, product_name, sale_amount, quantity, protection_eligible, protection_plan_sold,
         membership_sold, service_sold, is_return, store) AS first_of_content
  FROM raw_pos_feed)
SELECT source_file, CAST(count(*) AS BIGINT) AS row_count, min(feed_offset) AS first_offset,
       max(feed_offset) AS last_offset, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       CAST(count(*) FILTER (WHERE {_int('employee_id')} IS NULL OR {_dec('sale_amount')} IS NULL
                                OR {_dec('sale_amount')} = 0) AS BIGINT) AS rejected_rows,
       CAST(count(*) FILTER (WHERE feed_offset > first_of_content) AS BIGINT) AS resent_rows
FROM f GROUP BY source_file
"""

_FEED_TYPED = _TX_TYPED.replace("FROM raw_pos_transactions", "FROM raw_pos_feed").replace(
    "SELECT ", "SELECT received_at, feed_offset, ", 1)

MERGE_FEED_INTO_TRANSACTIONS_SQL = f"""
WITH base AS ({CLEAN_TRANSACTIONS_SQL}),
fv AS (SELECT * FROM ({_FEED_TYPED}) x WHERE employee_id IS NOT NULL AND sale_amount IS NOT NULL AND sale_amount <> 0),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id, employee_id, sale_date, product_id
                                     ORDER BY received_at DESC, feed_offset DESC) AS rn FROM fv) WHERE rn = 1)
SELECT b.*, CAST(NULL AS TIMESTAMP) AS received_at, CAST(NULL AS BIGINT) AS feed_offset FROM base b
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.record_id IS NOT DISTINCT FROM b.record_id
  AND l.employee_id IS NOT DISTINCT FROM b.employee_id AND l.sale_date IS NOT DISTINCT FROM b.sale_date
  AND l.product_id IS NOT DISTINCT FROM b.product_id)
UNION ALL
SELECT record_id, employee_id, year, month_num, month_name, sale_date, hours_worked, product_id, product_name,
       sale_amount, quantity, protection_eligible, protection_plan_sold, membership_sold, service_sold, is_return,
       store, received_at, feed_offset FROM latest
"""

EMPLOYEE_PEER_RANKS_SQL = f"""
{_WITH_CLEAN}
SELECT month_num, year, employee_id, first_name, last_name, employment_type, position, department,
       CAST({_peer_rank('sales_per_hour')} AS DOUBLE) AS sales_per_hour_rank,
       CAST({_peer_rank('protection_attach_rate')} AS DOUBLE) AS protection_attach_rate_rank,
       CAST({_peer_rank('membership_attach')} AS DOUBLE) AS membership_attach_rank,
       CAST({_peer_rank('service_attach_rate')} AS DOUBLE) AS service_attach_rate_rank,
       CAST({_peer_rank('returns_rate')} AS DOUBLE) AS returns_rate_rank,
       CAST({_peer_rank('total_sales')} AS DOUBLE) AS total_sales_rank
FROM m
"""

EMPLOYEE_MONTH_GAPS_SQL = f"""
{_WITH_CLEAN},
p AS (SELECT DISTINCT employee_id, year * 12 + month_num - 1 AS idx FROM m WHERE year IS NOT NULL AND month_num IS NOT NULL)
SELECT employee_id, CAST(min(idx) // 12 AS INTEGER) AS first_year, CAST(min(idx) % 12 + 1 AS INTEGER) AS first_month,
       CAST(max(idx) // 12 AS INTEGER) AS last_year, CAST(max(idx) % 12 + 1 AS INTEGER) AS last_month,
       CAST(count(*) AS INTEGER) AS months_recorded, CAST(max(idx) - min(idx) + 1 - count(*) AS INTEGER) AS months_missing
FROM p GROUP BY employee_id
"""

def _scorecard_history(x: str, typ: str, lower_is_better: bool = False) -> str:
    best, worst = ("min", "max") if lower_is_better else ("max", "min")
    avg = _rdiv_to(f"CAST(sum({x}) OVER e * 100 AS HUGEINT)", f"count({x}) OVER e", typ)
    return (f"{avg} AS avg_{x}, CAST({best}({x}) OVER e AS {typ}) AS best_{x}, "
            f"CAST({worst}({x}) OVER e AS {typ}) AS worst_{x}")


_SCORE_METRICS = (("total_sales", "DECIMAL(20,2)"), ("sales_per_hour", "DECIMAL(10,2)"),
                  ("protection_attach_rate", "DECIMAL(10,2)"), ("membership_attach", "DECIMAL(10,2)"),
                  ("service_attach_rate", "DECIMAL(10,2)"), ("returns_rate", "DECIMAL(10,2)"))

EMPLOYEE_SCORECARD_SQL = f"""
WITH m AS ({_EMPLOYEE_MONTHLY_BODY}),
h AS (
  SELECT *, count(*) OVER e AS months_recorded,
         row_number() OVER (PARTITION BY employee_id ORDER BY year DESC NULLS LAST, month_num DESC NULLS LAST,
                            first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                            employment_type DESC NULLS LAST, position DESC NULLS LAST,
                            department DESC NULLS LAST) AS latest,
         lag(total_sales) OVER ({_HISTORY}) AS prev_total_sales,
         lag(sales_per_hour) OVER ({_HISTORY}) AS prev_sales_per_hr,
         lag(protection_attach_rate) OVER ({_HISTORY}) AS prev_protection_attach_rate,
         lag(service_attach_rate) OVER ({_HISTORY}) AS prev_service_attach_rate,
         lag(membership_attach) OVER ({_HISTORY}) AS prev_membership_attach,
         lag(returns_rate) OVER ({_HISTORY}) AS prev_returns_rate,
         {', '.join(_scorecard_history(x, t, x == 'returns_rate') for x, t in _SCORE_METRICS)}
  FROM m WINDOW e AS (PARTITION BY employee_id)),
c AS (
  SELECT *, CAST(total_sales - prev_total_sales AS DECIMAL(20,2)) AS chg_total_sales,
         CAST(sales_per_hour - prev_sales_per_hr AS DECIMAL(10,2)) AS chg_sales_per_hour,
         CAST(protection_attach_rate - prev_protection_attach_rate AS DECIMAL(10,2)) AS chg_protection_attach_rate,
         CAST(service_attach_rate - prev_service_attach_rate AS DECIMAL(10,2)) AS chg_service_attach_rate,
         CAST(membership_attach - prev_membership_attach AS DECIMAL(10,2)) AS chg_membership_attach,
         CAST(returns_rate - prev_returns_rate AS DECIMAL(10,2)) AS chg_returns_rate
  FROM h WHERE latest = 1)
SELECT employee_id, first_name, last_name, department, position, employment_type, year AS latest_year,
       month_num AS latest_month_num, hours_worked, total_sales, sales_per_hour, protection_attach_rate,
       membership_attach, service_attach_rate, returns_rate, prev_total_sales, chg_total_sales, prev_sales_per_hr,
       chg_sales_per_hour, prev_protection_attach_rate, chg_protection_attach_rate, prev_service_attach_rate,
       chg_service_attach_rate, prev_membership_attach, chg_membership_attach, prev_returns_rate, chg_returns_rate,
       CAST(months_recorded AS BIGINT) AS months_recorded,
       {', '.join(f'avg_{x}, best_{x}, worst_{x}' for x, _ in _SCORE_METRICS)},
       CASE WHEN (CASE WHEN COALESCE(chg_sales_per_hour, 0) > 0 THEN 1 ELSE 0 END
                + CASE WHEN COALESCE(chg_protection_attach_rate, 0) > 0 THEN 1 ELSE 0 END
                + CASE WHEN COALESCE(chg_service_attach_rate, 0) > 0 THEN 1 ELSE 0 END) >= 2 THEN 'Improving'
            WHEN (CASE WHEN COALESCE(chg_sales_per_hour, 0) < 0 THEN 1 ELSE 0 END
                + CASE WHEN COALESCE(chg_protection_attach_rate, 0) < 0 THEN 1 ELSE 0 END
                + CASE WHEN COALESCE(chg_service_attach_rate, 0) < 0 THEN 1 ELSE 0 END) >= 2 THEN 'Declining'
            ELSE 'Stable / Mixed' END AS overall_trend
FROM c
"""

COACHING_STREAKS_SQL = f"""
WITH f AS (SELECT DISTINCT employee_id, year * 12 + month_num - 1 AS idx FROM ({COACHING_TARGETS_SQL}) x
           WHERE year IS NOT NULL AND month_num IS NOT NULL),
g AS (SELECT *, idx - row_number() OVER (PARTITION BY employee_id ORDER BY idx) AS grp FROM f)
SELECT employee_id, CAST(min(idx) // 12 AS INTEGER) AS start_year, CAST(min(idx) % 12 + 1 AS INTEGER) AS start_month,
       CAST(max(idx) // 12 AS INTEGER) AS end_year, CAST(max(idx) % 12 + 1 AS INTEGER) AS end_month,
       CAST(count(*) AS INTEGER) AS streak_months
FROM g GROUP BY employee_id, grp
"""

RECONCILE_TOTALS_SQL = f"""
{_WITH_CLEAN},
s AS (SELECT year, month_num, CAST(sum(total_sales) AS DECIMAL(20,2)) AS store_total_sales FROM m GROUP BY 1, 2),
d AS (SELECT year, month_num, CAST(sum(total_sales) AS DECIMAL(20,2)) AS department_total_sum FROM m GROUP BY 1, 2),
ids AS (SELECT employee_id, count(*) AS n FROM emp GROUP BY 1),
l AS (SELECT t.year, t.month_num, t.sale_amount, i.n FROM tx t LEFT JOIN ids i ON t.employee_id = i.employee_id),
p AS (SELECT year, month_num, CAST(sum(sale_amount) AS DECIMAL(20,2)) AS product_total_sum,
             CAST(COALESCE(sum(sale_amount) FILTER (WHERE n IS NULL), 0) AS DECIMAL(20,2)) AS orphan_sales,
             CAST(COALESCE(sum(sale_amount * (n - 1)) FILTER (WHERE n >= 2), 0) AS DECIMAL(20,2)) AS fanout_sales
      FROM l GROUP BY 1, 2)
SELECT s.year, s.month_num, s.store_total_sales, COALESCE(d.department_total_sum, 0) AS department_total_sum,
       COALESCE(p.product_total_sum, 0) AS product_total_sum, COALESCE(p.orphan_sales, 0) AS orphan_sales,
       COALESCE(p.fanout_sales, 0) AS fanout_sales,
       COALESCE(d.department_total_sum IS NOT DISTINCT FROM s.store_total_sales
         AND (COALESCE(p.product_total_sum, 0) - COALESCE(p.orphan_sales, 0) + COALESCE(p.fanout_sales, 0))
             IS NOT DISTINCT FROM s.store_total_sales, FALSE) AS balanced
FROM s LEFT JOIN d ON s.year IS NOT DISTINCT FROM d.year AND s.month_num IS NOT DISTINCT FROM d.month_num
       LEFT JOIN p ON s.year IS NOT DISTINCT FROM p.year AND s.month_num IS NOT DISTINCT FROM p.month_num
"""

_LINE_COLS = ("record_id, employee_id, year, month_num, month_name, sale_date, hours_worked, product_id, "
              "product_name, sale_amount, quantity, protection_eligible, protection_plan_sold, membership_sold, "
              "service_sold, is_return, store")

FEED_INGEST_EXACTLY_ONCE_SQL = f"""
SELECT min(feed_offset) AS first_offset, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       CAST(count(*) AS BIGINT) AS copies, {_LINE_COLS}
FROM raw_pos_feed GROUP BY {_LINE_COLS}
"""

_FEED_LATEST = f"""
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id, employee_id, sale_date, product_id
                                 ORDER BY received_at DESC, feed_offset DESC) AS rn
    FROM ({_FEED_TYPED}) x
    WHERE employee_id IS NOT NULL AND sale_amount IS NOT NULL AND sale_amount <> 0)
  WHERE rn = 1
"""

STREAMING_CLEAN_FEED_SQL = f"SELECT {_LINE_COLS}, received_at, feed_offset FROM ({_FEED_LATEST}) f"

STREAMING_STORE_DAILY_SQL = f"""
SELECT {_STORE} AS store, sale_date, CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(sale_amount) AS DECIMAL(20,2)) AS total_sales,
       CAST(count(*) FILTER (WHERE is_return = 1) AS BIGINT) AS return_lines
FROM ({_FEED_LATEST}) f WHERE sale_date IS NOT NULL GROUP BY 1, 2
"""

_MERGED_LINES = f"SELECT {_LINE_COLS} FROM ({MERGE_FEED_INTO_TRANSACTIONS_SQL}) mg"

STREAMING_EMPLOYEE_MONTHLY_SQL = _EMPLOYEE_MONTHLY_BODY.replace(
    f"FROM ({CLEAN_TRANSACTIONS_SQL}) t JOIN", f"FROM ({_MERGED_LINES}) t JOIN")

INCREMENTAL_REFRESH_SQL = STORE_MONTHLY_SQL.replace(_EMPLOYEE_MONTHLY_BODY, STREAMING_EMPLOYEE_MONTHLY_SQL)

_MONTH_KEY = ("month_num", "year", "employee_id", "first_name", "last_name", "employment_type", "position",
              "department")
_MONTH_MEASURES = ("hours_worked", "total_sales", "sales_per_hour", "protection_attach_rate", "membership_attach",
                   "service_attach_rate", "returns_rate")

RESTATED_EMPLOYEE_MONTHS_SQL = f"""
WITH b AS ({_EMPLOYEE_MONTHLY_BODY}), a AS ({STREAMING_EMPLOYEE_MONTHLY_SQL}),
j AS (SELECT {', '.join(f'COALESCE(b.{k}, a.{k}) AS {k}' for k in _MONTH_KEY)},
             b.employee_id IS NULL AS only_after, a.employee_id IS NULL AS only_before,
             {' AND '.join(f'b.{x} IS NOT DISTINCT FROM a.{x}' for x in _MONTH_MEASURES)} AS same,
             b.total_sales AS old_total_sales, a.total_sales AS new_total_sales
      FROM b FULL OUTER JOIN a ON {' AND '.join(f'b.{k} IS NOT DISTINCT FROM a.{k}' for k in _MONTH_KEY)})
SELECT {', '.join(_MONTH_KEY)},
       CASE WHEN only_after THEN 'added' WHEN only_before THEN 'removed' ELSE 'changed' END AS change_kind,
       old_total_sales, new_total_sales
FROM j WHERE only_after OR only_before OR NOT same
"""

PRODUCT_NAME_CONFLICTS_SQL = f"""
SELECT product_id, CAST(count(DISTINCT product_name) AS BIGINT) AS name_count,
       list_sort(list(DISTINCT product_name) FILTER (WHERE product_name IS NOT NULL)) AS names,
       CAST(count(*) AS BIGINT) AS line_count
FROM ({CLEAN_TRANSACTIONS_SQL}) t WHERE product_id IS NOT NULL
GROUP BY product_id HAVING count(DISTINCT product_name) >= 2
"""

PRODUCT_NAME_VARIANTS_SQL = f"""
SELECT upper(regexp_replace(trim(product_name, ' '), ' +', ' ', 'g')) AS canonical_name,
       CAST(count(DISTINCT product_name) AS BIGINT) AS variant_count,
       list_sort(list(DISTINCT {_int('product_id')}) FILTER (WHERE {_int('product_id')} IS NOT NULL)) AS product_ids,
       CAST(count(*) AS BIGINT) AS row_count
FROM raw_products WHERE product_name IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT product_name) >= 2 OR count(DISTINCT {_int('product_id')}) >= 2
"""


def _audit(table: str, column: str, parsed: str) -> str:
    missing = f"({column} IS NULL OR trim({column}, ' ') = '')"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
            f"CAST(count(*) FILTER (WHERE {missing}) AS BIGINT) AS missing_count, "
            f"CAST(count(*) FILTER (WHERE NOT {missing} AND ({parsed}) IS NULL) AS BIGINT) AS failed_count "
            f"FROM {table}")


PARSE_FAILURE_AUDIT_SQL = "\nUNION ALL\n".join(
    [_audit("raw_employees", "employee_id", _int("employee_id")),
     _audit("raw_employees", "hire_date", _date("hire_date", "%d-%m-%Y")),
     _audit("raw_products", "product_id", _int("product_id")),
     _audit("raw_products", "price", _dec("price")),
     _audit("raw_products", "margin_pct", _dec("replace(trim(margin_pct, ' '), chr(13), '')", 5, 2))]
    + [_audit("raw_pos_transactions", c, _int(c)) for c in (
        "record_id", "employee_id", "year", "month_num", "hours_worked", "product_id", "quantity",
        "protection_plan_sold", "membership_sold", "service_sold", "is_return")]
    + [_audit("raw_pos_transactions", "sale_date", _date("sale_date", "%d/%m/%Y")),
       _audit("raw_pos_transactions", "sale_amount", _dec("sale_amount"))]
)

FUZZY_DUPLICATE_EMPLOYEES_SQL = f"""
WITH e AS (SELECT DISTINCT employee_id, first_name, last_name, hire_date,
                  COALESCE(first_name, '') || ' ' || COALESCE(last_name, '') AS full_name
           FROM ({CLEAN_EMPLOYEES_SQL}) c)
SELECT a.employee_id AS employee_id_a, a.first_name AS first_name_a, a.last_name AS last_name_a,
       a.hire_date AS hire_date_a, b.employee_id AS employee_id_b, b.first_name AS first_name_b,
       b.last_name AS last_name_b, b.hire_date AS hire_date_b,
       CAST(levenshtein(a.full_name, b.full_name) AS INTEGER) AS distance
FROM e a JOIN e b ON a.employee_id < b.employee_id
WHERE levenshtein(a.full_name, b.full_name) <= 1
  AND (a.hire_date IS NULL OR b.hire_date IS NULL OR a.hire_date = b.hire_date)
"""

_MANAGER_LINKS = f"""
  SELECT DISTINCT employee_id, mgr AS manager_id FROM (
    SELECT employee_id, {_int("replace(manager_id, chr(13), '')")} AS mgr FROM ({CLEAN_EMPLOYEES_SQL}) c)
  WHERE mgr IS NOT NULL AND mgr <> employee_id
"""

MANAGER_CHAIN_DEPTH_SQL = f"""
WITH RECURSIVE parent AS (SELECT employee_id, min(manager_id) AS p FROM ({_MANAGER_LINKS}) l GROUP BY 1),
ids AS (SELECT DISTINCT employee_id FROM ({CLEAN_EMPLOYEES_SQL}) c),
walk(start, cur, steps, path, cyc) AS (
  SELECT employee_id, employee_id, 0, [employee_id], false FROM ids
  UNION ALL
  SELECT w.start, p.p, w.steps + 1, list_append(w.path, p.p), list_contains(w.path, p.p)
  FROM walk w JOIN parent p ON p.employee_id = w.cur WHERE NOT w.cyc),
last AS (SELECT start, arg_max(cur, steps) AS cur, max(steps) AS steps, bool_or(cyc) AS cyc FROM walk GROUP BY 1)
SELECT start AS employee_id, CASE WHEN cyc THEN NULL ELSE cur END AS top_manager_id,
       CAST(CASE WHEN cyc THEN NULL ELSE steps END AS INTEGER) AS chain_length, cyc AS in_cycle
FROM last
"""

MANAGER_ORG_ROLLUP_SQL = f"""
WITH RECURSIVE links AS ({_MANAGER_LINKS}),
reach(report_id, manager_id, depth, path) AS (
  SELECT employee_id, manager_id, 1, [employee_id, manager_id] FROM links
  UNION ALL
  SELECT r.report_id, l.manager_id, r.depth + 1, list_append(r.path, l.manager_id)
  FROM reach r JOIN links l ON l.employee_id = r.manager_id WHERE NOT list_contains(r.path, l.manager_id)),
pairs AS (SELECT report_id, manager_id, min(depth) AS depth FROM reach WHERE report_id <> manager_id GROUP BY 1, 2),
{_WITH_CLEAN.removeprefix('WITH ')},
life AS (SELECT employee_id, sum(total_sales) AS s FROM m GROUP BY 1)
SELECT p.manager_id, CAST(count(*) AS BIGINT) AS report_count, CAST(max(p.depth) AS INTEGER) AS max_depth,
       CAST(COALESCE(sum(l.s), 0) AS DECIMAL(20,2)) AS org_total_sales
FROM pairs p LEFT JOIN life l ON l.employee_id = p.report_id
GROUP BY p.manager_id
"""

def _raw_as_loaded(table: str, columns: tuple[str, ...]) -> str:
    """A raw table as a CSV round trip returns it: empty text comes back as NULL."""
    return "SELECT " + ", ".join(f"NULLIF({c}, '') AS {c}" for c in columns) + f" FROM {table}"


LOADED_RAW_EMPLOYEES_SQL = _raw_as_loaded("raw_employees", (
    "employee_id", "first_name", "last_name", "position", "department", "store", "hire_date", "hourly_rate",
    "employment_type", "manager_id"))
LOADED_RAW_PRODUCTS_SQL = _raw_as_loaded("raw_products", (
    "product_id", "product_name", "category", "brand", "price", "protection_eligible", "margin_pct"))
LOADED_RAW_TRANSACTIONS_SQL = _raw_as_loaded("raw_pos_transactions", tuple(_LINE_COLS.split(", ")))

PUBLISHED_VIEW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{view}' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql}) v"
    for view, sql in (
        ("vw_employee_monthly", EMPLOYEE_MONTHLY_SQL), ("vw_product_performance", PRODUCT_PERFORMANCE_SQL),
        ("vw_coaching_targets", COACHING_TARGETS_SQL), ("vw_employee_trend", EMPLOYEE_TREND_SQL),
        ("vw_employee_scorecard", EMPLOYEE_SCORECARD_SQL), ("vw_department_summary", DEPARTMENT_SUMMARY_SQL),
        ("vw_store_monthly", STORE_MONTHLY_SQL)))

SALES_PER_HOUR_OUTLIERS_SQL = f"""
WITH m AS ({_EMPLOYEE_MONTHLY_BODY}),
v AS (SELECT *, CAST(sales_per_hour AS DOUBLE) AS x FROM m WHERE sales_per_hour IS NOT NULL),
s AS (SELECT *, count(*) OVER p AS n, avg(x) OVER p AS peer_mean, stddev_pop(x) OVER p AS peer_stddev
      FROM v WINDOW p AS (PARTITION BY year, month_num, department))
SELECT month_num, year, employee_id, first_name, last_name, employment_type, position, department, sales_per_hour,
       peer_mean, peer_stddev, (x - peer_mean) / peer_stddev AS z_score
FROM s WHERE n >= 5 AND peer_stddev > 0 AND abs((x - peer_mean) / peer_stddev) > 3
"""

QUARANTINE_SUMMARY_SQL = f"""
WITH et AS (
  SELECT {_int('employee_id')} AS id, {_norm('first_name')} AS f, {_norm('last_name')} AS l,
         {_date('hire_date', '%d-%m-%Y')} AS h, COALESCE(position, 'N/A') AS position,
         CASE WHEN {_norm('department')} LIKE '%APLL%' THEN 'APPLIANCES'
              WHEN {_norm('department')} LIKE '%MOBL%' THEN 'MOBILE' ELSE {_norm('department')} END AS department,
         store, COALESCE(hourly_rate, 'N/A') AS hourly_rate, employment_type, manager_id
  FROM raw_employees),
er AS (SELECT *, row_number() OVER w AS rn, first_value(id) OVER w AS winner FROM et
       WINDOW w AS (PARTITION BY f, l, h ORDER BY id ASC NULLS FIRST, position ASC NULLS FIRST,
                    department ASC NULLS FIRST, store ASC NULLS FIRST, hourly_rate ASC NULLS FIRST,
                    employment_type ASC NULLS FIRST, manager_id ASC NULLS FIRST)),
pt AS (
  SELECT product_name IS NULL AS no_name, {_int('product_id')} AS id, {_norm('product_name')} AS n,
         {_norm('category')} AS category, {_norm('brand')} AS brand, {_dec('price')} AS price,
         {_flag('protection_eligible')} AS pe, {_dec("replace(trim(margin_pct, ' '), chr(13), '')", 5, 2)} AS mp
  FROM raw_products),
pr AS (SELECT *, row_number() OVER w AS rn, first_value(id) OVER w AS winner FROM pt WHERE NOT no_name
       WINDOW w AS (PARTITION BY n ORDER BY id ASC NULLS FIRST, category ASC NULLS FIRST, brand ASC NULLS FIRST,
                    price ASC NULLS FIRST, pe ASC NULLS FIRST, mp ASC NULLS FIRST)),
tt AS ({_TX_TYPED}),
tv AS (SELECT count(*) AS valid, count(DISTINCT (record_id, employee_id, sale_date, product_id)) AS kept
       FROM tt WHERE employee_id IS NOT NULL AND sale_amount IS NOT NULL AND sale_amount <> 0),
rows AS (
  SELECT 'raw_employees' AS table_name,
         CASE WHEN id IS NULL THEN 'bad_id' WHEN winner IS NULL THEN 'lost_to_bad_id'
              WHEN rn = 1 THEN 'kept' ELSE 'duplicate' END AS reason
  FROM er
  UNION ALL
  SELECT 'raw_products', 'missing_name' FROM pt WHERE no_name
  UNION ALL
  SELECT 'raw_products', CASE WHEN id IS NULL THEN 'bad_id' WHEN winner IS NULL THEN 'lost_to_bad_id'
                              WHEN rn = 1 THEN 'kept' ELSE 'duplicate' END FROM pr
  UNION ALL
  SELECT 'raw_pos_transactions', CASE WHEN employee_id IS NULL THEN 'missing_employee' ELSE 'bad_amount' END
  FROM tt WHERE NOT (employee_id IS NOT NULL AND sale_amount IS NOT NULL AND sale_amount <> 0))
SELECT table_name, reason, CAST(count(*) AS BIGINT) AS row_count FROM rows GROUP BY 1, 2
UNION ALL SELECT 'raw_pos_transactions', 'kept', CAST(kept AS BIGINT) FROM tv
UNION ALL SELECT 'raw_pos_transactions', 'duplicate', CAST(valid - kept AS BIGINT) FROM tv WHERE valid > kept
"""

SELLER_STORE_MOBILITY_SQL = f"""
{_WITH_CLEAN},
homes AS (SELECT DISTINCT employee_id, {_STORE} AS home FROM emp WHERE {_STORE} IS NOT NULL),
l AS (SELECT t.year, t.month_num, t.employee_id, t.sale_amount, {_STORE.replace('store', 't.store')} AS s
      FROM tx t WHERE t.employee_id IN (SELECT employee_id FROM emp)),
a AS (SELECT l.*, s IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM homes h WHERE h.employee_id = l.employee_id AND h.home = l.s) AS away FROM l)
SELECT year, month_num, employee_id, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(*) FILTER (WHERE away) AS BIGINT) AS away_lines,
       CAST(count(DISTINCT s) FILTER (WHERE away) AS BIGINT) AS away_stores,
       CAST(COALESCE(sum(sale_amount) FILTER (WHERE away), 0) AS DECIMAL(20,2)) AS away_sales
FROM a GROUP BY 1, 2, 3
"""

# Oracle SQL by the name of the job it checks.
APPROX_MEDIAN_LINE_AMOUNT_SQL = f"""
SELECT t.year, t.month_num, e.department, count(*) AS line_count,
       CAST(quantile_disc(t.sale_amount, 0.5) AS DOUBLE) AS median_amount
FROM ({CLEAN_TRANSACTIONS_SQL}) t JOIN ({CLEAN_EMPLOYEES_SQL}) e ON t.employee_id = e.employee_id
WHERE t.is_return = 0 GROUP BY t.year, t.month_num, e.department
"""

_CATEGORY = f"(SELECT product_id, min(category) AS category FROM ({CLEAN_PRODUCTS_SQL}) GROUP BY product_id)"

PRODUCT_ABC_CLASSES_SQL = f"""
WITH t AS MATERIALIZED ({CLEAN_TRANSACTIONS_SQL}), p AS ({CLEAN_PRODUCTS_SQL}),
totals AS (
  SELECT product_id, CAST(COALESCE(sum(sale_amount), 0) AS DECIMAL(20,2)) AS total_sales
  FROM (SELECT product_id FROM t UNION SELECT product_id FROM p) ids LEFT JOIN t USING (product_id)
  WHERE product_id IS NOT NULL GROUP BY product_id),
ranked AS (
  SELECT *, row_number() OVER o AS sales_rank,
         COALESCE(sum(total_sales) OVER (ORDER BY total_sales DESC, product_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS sales_before,
         (SELECT sum(total_sales) FROM totals WHERE total_sales > 0) AS everything
  FROM totals WINDOW o AS (ORDER BY total_sales DESC, product_id))
SELECT product_id, total_sales, sales_rank, sales_before,
       CASE WHEN total_sales <= 0 THEN 'C' WHEN sales_before * 100 < everything * 80 THEN 'A'
            WHEN sales_before * 100 < everything * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

ATTACH_GAP_DRIVERS_SQL = f"""
WITH j AS MATERIALIZED (
  SELECT t.year, t.month_num, e.department, c.category, COALESCE(t.protection_plan_sold, 0) AS plans,
         CASE WHEN t.protection_eligible = 'YES' THEN 1 ELSE 0 END AS eligible
  FROM ({CLEAN_TRANSACTIONS_SQL}) t JOIN ({CLEAN_EMPLOYEES_SQL}) e ON t.employee_id = e.employee_id
  LEFT JOIN {_CATEGORY} c ON t.product_id = c.product_id),
rated AS (
  SELECT *, 100.0::DOUBLE * sum(plans) OVER (PARTITION BY year, month_num, category)
            / NULLIF(sum(eligible) OVER (PARTITION BY year, month_num, category), 0) AS category_rate,
         100.0::DOUBLE * sum(plans) OVER (PARTITION BY year, month_num)
            / NULLIF(sum(eligible) OVER (PARTITION BY year, month_num), 0) AS month_rate
  FROM j)
SELECT year, month_num, department, sum(eligible) AS eligible_lines,
       COALESCE(100.0::DOUBLE * sum(plans) / NULLIF(sum(eligible), 0), 0) AS attach_rate,
       avg(CASE WHEN eligible = 1 THEN category_rate END) AS mix_expected_rate,
       COALESCE(max(month_rate), 0) AS business_rate
FROM rated GROUP BY year, month_num, department
"""

COACHING_OUTCOMES_SQL = f"""
WITH m AS (
  SELECT *, lead(protection_attach_rate) OVER (
             PARTITION BY employee_id ORDER BY year NULLS FIRST, month_num NULLS FIRST, first_name NULLS FIRST,
             last_name NULLS FIRST, employment_type NULLS FIRST, position NULLS FIRST, department NULLS FIRST)
           - protection_attach_rate AS next_change
  FROM ({EMPLOYEE_MONTHLY_SQL})),
flagged AS (
  SELECT m.*, c.coaching_reason IS NOT NULL AS target
  FROM m LEFT JOIN ({COACHING_TARGETS_SQL}) c
    ON m.year IS NOT DISTINCT FROM c.year AND m.month_num IS NOT DISTINCT FROM c.month_num
   AND m.employee_id = c.employee_id AND m.first_name IS NOT DISTINCT FROM c.first_name
   AND m.last_name IS NOT DISTINCT FROM c.last_name AND m.position IS NOT DISTINCT FROM c.position
   AND m.department IS NOT DISTINCT FROM c.department)
SELECT year, month_num, count(*) FILTER (target) AS target_count,
       count(next_change) FILTER (target) AS followed_count,
       count(*) FILTER (target AND next_change > 0) AS improved_count,
       {_mean("CASE WHEN target THEN next_change END")} AS avg_target_change,
       {_mean("CASE WHEN NOT target THEN next_change END")} AS avg_other_change
FROM flagged GROUP BY year, month_num HAVING count(*) FILTER (target) > 0
"""

SELLER_DISCOUNT_MONTHLY_SQL = f"""
WITH prices AS (
  SELECT DISTINCT ON (product_id) product_id, price FROM ({CLEAN_PRODUCTS_SQL}) ORDER BY product_id, product_name),
j AS (
  SELECT t.*, p.price, COALESCE(p.price > 0 AND t.quantity > 0, false) AS priced
  FROM ({CLEAN_TRANSACTIONS_SQL}) t LEFT JOIN prices p USING (product_id) WHERE t.is_return = 0),
s AS (
  SELECT year, month_num, employee_id, count(*) FILTER (priced) AS priced_lines, count(*) FILTER (NOT priced) AS unpriced_lines,
         COALESCE(sum(price * quantity) FILTER (priced), 0) AS list_value,
         COALESCE(sum(sale_amount) FILTER (priced), 0) AS sold_value
  FROM j GROUP BY year, month_num, employee_id)
SELECT *, list_value - sold_value AS discount_value,
       {_rdiv("CAST(10000 * 100 * (list_value - sold_value) AS HUGEINT)", "CAST(100 * list_value AS HUGEINT)")} AS discount_pct
FROM s
"""

SALES_CHANGE_DRIVERS_SQL = f"""
WITH t AS MATERIALIZED (
  SELECT CAST(year AS BIGINT) AS year, month_num, product_id, sale_amount, quantity,
         COALESCE(is_return = 0 AND product_id IS NOT NULL AND quantity > 0 AND sale_amount > 0, false) AS regular
  FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE year IS NOT NULL AND month_num IS NOT NULL),
months AS (SELECT DISTINCT year, month_num FROM t),
compared AS (SELECT a.* FROM months a JOIN months b ON a.month_num = b.month_num AND a.year = b.year + 1),
per AS (
  SELECT m.year, m.month_num, t.product_id, t.year = m.year AS is_now, sum(sale_amount) AS total,
         sum(sale_amount) FILTER (regular) AS sales, sum(quantity) FILTER (regular) AS units
  FROM compared m JOIN t ON t.month_num = m.month_num AND t.year IN (m.year, m.year - 1)
  GROUP BY ALL),
both_years AS (
  SELECT year, month_num, product_id, max(total) FILTER (is_now) AS total, max(total) FILTER (NOT is_now) AS prior_total,
         max(sales) FILTER (is_now) AS sales, max(sales) FILTER (NOT is_now) AS prior,
         max(units) FILTER (is_now) AS units, max(units) FILTER (NOT is_now) AS prior_units
  FROM per GROUP BY year, month_num, product_id)
SELECT year, month_num, category, COALESCE(sum(total), 0) AS total_sales, COALESCE(sum(prior_total), 0) AS prior_sales,
       COALESCE(sum(sales) FILTER (prior IS NOT NULL), 0) AS kept_sales,
       COALESCE(sum(prior) FILTER (sales IS NOT NULL), 0) AS prior_kept_sales,
       COALESCE(sum(CAST(prior AS DOUBLE) * units / prior_units), 0) AS kept_at_prior_prices,
       COALESCE(sum(sales) FILTER (prior IS NULL), 0) AS new_sales,
       COALESCE(sum(prior) FILTER (sales IS NULL), 0) AS dropped_sales
FROM both_years LEFT JOIN {_CATEGORY} c USING (product_id) GROUP BY year, month_num, category
"""

PERSON_MONTHLY_SALES_SQL = f"""
WITH held AS (
  SELECT DISTINCT {_int('employee_id')} AS employee_id, {_norm('first_name')} AS first_name, {_norm('last_name')} AS last_name,
         {_date('hire_date', '%d-%m-%Y')} AS hire_date
  FROM raw_employees WHERE {_int('employee_id')} IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY employee_id) AS people FROM held),
own AS (SELECT *, min(employee_id) OVER (PARTITION BY first_name, last_name, hire_date) AS lowest FROM counted WHERE people = 1),
kept AS (SELECT DISTINCT employee_id FROM ({CLEAN_EMPLOYEES_SQL})),
j AS (
  SELECT t.year, t.month_num, COALESCE(o.lowest, t.employee_id) AS employee_id,
         CASE WHEN o.lowest IS NOT NULL THEN 'person'
              WHEN t.employee_id IN (SELECT employee_id FROM held) THEN 'shared' ELSE 'unknown' END AS credit,
         o.first_name, o.last_name, o.hire_date, t.sale_amount,
         o.lowest IS NOT NULL AND t.employee_id NOT IN (SELECT employee_id FROM kept) AS recovered
  FROM ({CLEAN_TRANSACTIONS_SQL}) t LEFT JOIN own o ON t.employee_id = o.employee_id)
SELECT year, month_num, employee_id, credit, first_name, last_name, hire_date, count(*) AS line_count,
       sum(sale_amount) AS total_sales, COALESCE(sum(sale_amount) FILTER (recovered), 0) AS recovered_sales
FROM j GROUP BY year, month_num, employee_id, credit, first_name, last_name, hire_date
"""

_RETURNS_JUDGED = f"""
WITH r AS (
  SELECT return_no, {_int('record_id')} AS record_id, {_int('product_id')} AS product_id,
         {_date('return_date', '%d/%m/%Y')} AS return_date, {_norm('reason')} AS reason FROM raw_returns),
numbered AS (SELECT *, row_number() OVER (PARTITION BY record_id, product_id ORDER BY return_no) AS booking FROM r),
s AS (SELECT * FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE sale_amount > 0 AND is_return IS DISTINCT FROM 1),
j AS (
  SELECT n.*, count(s.sale_amount) AS fitting, min(s.employee_id) AS seller, min(s.year) AS year, min(s.month_num) AS month_num,
         min(s.sale_date) AS sold, min(s.sale_amount) AS amount
  FROM numbered n LEFT JOIN s ON n.record_id = s.record_id AND n.product_id IS NOT DISTINCT FROM s.product_id GROUP BY ALL)
SELECT *, CASE WHEN record_id IS NULL THEN 'no_receipt' WHEN fitting = 0 THEN 'no_sale' WHEN fitting > 1 THEN 'ambiguous'
               WHEN booking > 1 THEN 'booked_again' ELSE 'accepted' END AS status FROM j
"""

MATCH_POSTAL_RETURNS_SQL = f"""
SELECT return_no, record_id, product_id, return_date, reason, status,
       CASE WHEN fitting = 1 THEN seller END AS employee_id, CASE WHEN fitting = 1 THEN sold END AS sale_date,
       CASE WHEN fitting = 1 THEN amount END AS sale_amount, CASE WHEN fitting = 1 THEN return_date - sold END AS days_to_return
FROM ({_RETURNS_JUDGED})
"""

SETTLE_POSTAL_RETURNS_SQL = f"""
WITH gross AS (
  SELECT year, month_num, employee_id, sum(sale_amount) AS gross_sales FROM ({CLEAN_TRANSACTIONS_SQL}) GROUP BY ALL),
back AS (
  SELECT year, month_num, seller, count(*) AS n, sum(amount) AS refund FROM ({_RETURNS_JUDGED}) WHERE status = 'accepted' GROUP BY ALL)
SELECT g.year, g.month_num, g.employee_id, gross_sales, COALESCE(n, 0) AS returned_lines, COALESCE(refund, 0) AS refunded_sales,
       gross_sales - COALESCE(refund, 0) AS net_sales
FROM gross g LEFT JOIN back b ON g.employee_id = b.seller AND g.year IS NOT DISTINCT FROM b.year
  AND g.month_num IS NOT DISTINCT FROM b.month_num
"""

STREAMING_STORE_DAILY_LATE_CUTOFF_SQL = f"""
WITH f AS (
  SELECT *, received_at < sale_date + INTERVAL 30 DAY AS on_time,
         NULLIF(trim(replace(store, chr(13), ''), ' '), '') AS shop
  FROM ({_FEED_TYPED}) WHERE sale_date IS NOT NULL AND employee_id IS NOT NULL AND sale_amount <> 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY on_time, record_id, employee_id, sale_date, product_id
                               ORDER BY received_at DESC, feed_offset DESC) AS version FROM f)
SELECT shop AS store, sale_date, count(*) FILTER (on_time) AS line_count,
       COALESCE(sum(sale_amount) FILTER (on_time), 0) AS total_sales,
       count(*) FILTER (on_time AND is_return = 1) AS return_lines, count(*) FILTER (NOT on_time) AS late_lines,
       COALESCE(sum(sale_amount) FILTER (NOT on_time), 0) AS late_sales
FROM ranked WHERE version = 1 OR NOT on_time GROUP BY shop, sale_date
"""

ORACLE_SQL = {
    "approx_median_line_amount": APPROX_MEDIAN_LINE_AMOUNT_SQL,
    "product_abc_classes": PRODUCT_ABC_CLASSES_SQL,
    "attach_gap_drivers": ATTACH_GAP_DRIVERS_SQL,
    "coaching_outcomes": COACHING_OUTCOMES_SQL,
    "seller_discount_monthly": SELLER_DISCOUNT_MONTHLY_SQL,
    "sales_change_drivers": SALES_CHANGE_DRIVERS_SQL,
    "person_monthly_sales": PERSON_MONTHLY_SALES_SQL,
    "match_postal_returns": MATCH_POSTAL_RETURNS_SQL,
    "settle_postal_returns": SETTLE_POSTAL_RETURNS_SQL,
    "clean_employees": CLEAN_EMPLOYEES_SQL,
    "clean_products": CLEAN_PRODUCTS_SQL,
    "clean_transactions": CLEAN_TRANSACTIONS_SQL,
    "employee_monthly": EMPLOYEE_MONTHLY_SQL,
    "product_performance": PRODUCT_PERFORMANCE_SQL,
    "department_summary": DEPARTMENT_SUMMARY_SQL,
    "store_monthly": STORE_MONTHLY_SQL,
    "employee_trend": EMPLOYEE_TREND_SQL,
    "coaching_targets": COACHING_TARGETS_SQL,
    "orphan_sales": ORPHAN_SALES_SQL,
    "daily_store_sales": DAILY_STORE_SALES_SQL,
    "returns_by_product": RETURNS_BY_PRODUCT_SQL,
    "store_location_monthly": STORE_LOCATION_MONTHLY_SQL,
    "category_monthly": CATEGORY_MONTHLY_SQL,
    "brand_margin_monthly": BRAND_MARGIN_MONTHLY_SQL,
    "top_sellers_per_month": TOP_SELLERS_PER_MONTH_SQL,
    "top_products_per_month": TOP_PRODUCTS_PER_MONTH_SQL,
    "employee_rolling_three_months": EMPLOYEE_ROLLING_THREE_MONTHS_SQL,
    "store_year_over_year": STORE_YEAR_OVER_YEAR_SQL,
    "department_month_over_month": DEPARTMENT_MONTH_OVER_MONTH_SQL,
    "department_share_of_store": DEPARTMENT_SHARE_OF_STORE_SQL,
    "employee_tenure_cohorts": EMPLOYEE_TENURE_COHORTS_SQL,
    "manager_team_monthly": MANAGER_TEAM_MONTHLY_SQL,
    "payroll_efficiency": PAYROLL_EFFICIENCY_SQL,
    "employment_type_monthly": EMPLOYMENT_TYPE_MONTHLY_SQL,
    "attach_funnel": ATTACH_FUNNEL_SQL,
    "weekday_profile": WEEKDAY_PROFILE_SQL,
    "store_department_cube": STORE_DEPARTMENT_CUBE_SQL,
    "duplicate_transaction_groups": DUPLICATE_TRANSACTION_GROUPS_SQL,
    "period_date_mismatch": PERIOD_DATE_MISMATCH_SQL,
    "shared_employee_ids": SHARED_EMPLOYEE_IDS_SQL,
    "department_value_map": DEPARTMENT_VALUE_MAP_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "feed_file_audit": FEED_FILE_AUDIT_SQL,
    "merge_feed_into_transactions": MERGE_FEED_INTO_TRANSACTIONS_SQL,
    "employee_peer_ranks": EMPLOYEE_PEER_RANKS_SQL,
    "employee_month_gaps": EMPLOYEE_MONTH_GAPS_SQL,
    "employee_scorecard": EMPLOYEE_SCORECARD_SQL,
    "coaching_streaks": COACHING_STREAKS_SQL,
    "reconcile_totals": RECONCILE_TOTALS_SQL,
    "feed_ingest_exactly_once": FEED_INGEST_EXACTLY_ONCE_SQL,
    "streaming_clean_feed": STREAMING_CLEAN_FEED_SQL,
    "streaming_store_daily": STREAMING_STORE_DAILY_SQL,
    "streaming_employee_monthly": STREAMING_EMPLOYEE_MONTHLY_SQL,
    "restated_employee_months": RESTATED_EMPLOYEE_MONTHS_SQL,
    "product_name_conflicts": PRODUCT_NAME_CONFLICTS_SQL,
    "product_name_variants": PRODUCT_NAME_VARIANTS_SQL,
    "parse_failure_audit": PARSE_FAILURE_AUDIT_SQL,
    "fuzzy_duplicate_employees": FUZZY_DUPLICATE_EMPLOYEES_SQL,
    "manager_chain_depth": MANAGER_CHAIN_DEPTH_SQL,
    "manager_org_rollup": MANAGER_ORG_ROLLUP_SQL,
    "sales_per_hour_outliers": SALES_PER_HOUR_OUTLIERS_SQL,
    "quarantine_summary": QUARANTINE_SUMMARY_SQL,
    "seller_store_mobility": SELLER_STORE_MOBILITY_SQL,
}
