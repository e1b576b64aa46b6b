"""Quarterly shop reports: cleaning, restatements, month allocation and customer plans.

``period_reports`` holds every figure as landed text, and a quarter may be restated in a
later row.  The allocation keeps the newest version per (entity, quarter), parses the
figures, picks each quarter's promotion rule and expands it to three monthly rows --
all row-local work after one shuffle on (entity, quarter).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import clean_number, month_ordinal, quarter_start
from shoplens.operators.allocation import (
    PROMOTION_RULES,
    QUARTER_DEFAULTS,
    apportion,
    disaggregate_quarters,
    estimate_customers,
    match_rule,
)
from shoplens.operators.versions import newest_per_key
from shoplens.sources.keyed import merge_keyed, read_keyed
from shoplens.sources.storage import materialize, run_dir, write_csv, write_parquet
from shoplens.sources.tables import read_table

# Landed figure columns and the names they take in the monthly report.
FIGURES = {
    "total_sales_usd_mln": "sales_usd_mln",
    "gmv_usd_bln": "gmv_usd_bln",
    "gross_profit_usd_mln": "gross_profit_usd_mln",
    "operating_profit_usd_mln": "operating_profit_usd_mln",
    "avg_order_value_usd": "avg_order_value_usd",
    "active_stores_mln": "active_stores_mln",
    "repeat_rate": "repeat_rate",
}
FLOWS = ["sales_usd_mln", "gmv_usd_bln", "gross_profit_usd_mln", "operating_profit_usd_mln"]
LEVELS = ["avg_order_value_usd", "active_stores_mln", "repeat_rate"]
MONTHLY_COLUMNS = ["entity", "month", "promotion", "weight", "is_peak", *FLOWS, *LEVELS, "est_customers"]


# --- cleaning and restatements -----------------------------------------------------------


def clean_reports(reports: DataFrame) -> DataFrame:
    """Every report row with its figures parsed to numbers (bad text as null)."""
    return reports.select(
        "entity",
        "quarter",
        "reported_at",
        *[clean_number(c).alias(c) for c in FIGURES],
        clean_number("growth_yoy").alias("growth_rate"),
    )


def clean_numeric_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_reports(read_table(spark, root, "period_reports"))


def _clean_sql(c: str) -> str:
    s = f"regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[\\s$,]', '', 'g')"
    body = f"regexp_replace({s}, '%$', '')"
    num = f"CASE WHEN regexp_full_match({body}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN {body}::DOUBLE END"
    return f"(CASE WHEN suffix({s}, '%') THEN ({num}) / 100 ELSE ({num}) END)"


def _quarter_sql(c: str) -> str:
    s = f"upper(regexp_replace({c}, '\\s+', '', 'g'))"
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}Q[1-4]') THEN make_date(substr({s}, 1, 4)::INT, "
        f"(substr({s}, 6, 1)::INT - 1) * 3 + 1, 1) END)"
    )


CLEAN_NUMERIC_SQL = f"""
SELECT entity, quarter, reported_at, {", ".join(f"{_clean_sql(c)} AS {c}" for c in FIGURES)},
       {_clean_sql("growth_yoy")} AS growth_rate
FROM period_reports
"""


def newest_reports(reports: DataFrame) -> DataFrame:
    """Per (entity, quarter) the row with the newest ``reported_at``; the quarter text is
    parsed to ``period_start`` (case and white space ignored) and ``versions`` counts the
    rows of that quarter.  Rows whose quarter does not parse are left out."""
    r = reports.withColumn("period_start", quarter_start("quarter")).where(F.col("period_start").isNotNull())
    return newest_per_key(r, ["entity", "period_start"], [F.col("reported_at").desc()], count_as="versions")


NEWEST_REPORTS_CTE = f"""nr AS (
  SELECT *, {_quarter_sql("quarter")} AS period_start,
         count(*) OVER (PARTITION BY entity, {_quarter_sql("quarter")}) AS versions
  FROM period_reports WHERE {_quarter_sql("quarter")} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY entity, {_quarter_sql("quarter")} ORDER BY reported_at DESC) = 1)"""

RESTATEMENT_COLUMNS = [
    "entity", "period_start", "reported_at", "total_sales_usd_mln", "avg_order_value_usd", "repeat_rate",
    "promotions", "top_categories",
]


def merge_reports(spark: SparkSession, table: str, batch: DataFrame) -> int:
    """Upsert report rows keyed by (entity, quarter): the newest ``reported_at`` wins.
    Partitioned by report year, so a restatement rewrites only its year."""
    b = batch.withColumn("period_start", quarter_start("quarter")).where(F.col("period_start").isNotNull())
    return merge_keyed(
        spark, table, b, ["entity", "period_start"], [F.col("reported_at").desc()], "report_year", F.year("period_start")
    )


def report_restatement_merge(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Upsert all landed report rows into a keyed table (by arrival year, so restatements
    arrive after the rows they replace) and return the current row of every quarter with
    its number of landed versions."""
    table = table or f"{run_dir(spark, 'report_restatement_merge')}/table"
    reports = read_table(spark, root, "period_reports")
    years = sorted(r[0] for r in reports.select(F.year("reported_at")).distinct().collect())
    for y in years:
        merge_reports(spark, table, reports.where(F.year("reported_at") == y))
    current = read_keyed(spark, table, "report_year")
    versions = (
        reports.withColumn("period_start", quarter_start("quarter"))
        .groupBy("entity", "period_start")
        .agg(F.count(F.lit(1)).alias("versions"))
    )
    return current.join(versions, ["entity", "period_start"]).select(*RESTATEMENT_COLUMNS, "versions")


REPORT_RESTATEMENT_MERGE_SQL = f"""
WITH {NEWEST_REPORTS_CTE}
SELECT {", ".join(RESTATEMENT_COLUMNS)}, versions FROM nr
"""


# --- rules and allocation ----------------------------------------------------------------


def with_rule(newest: DataFrame) -> DataFrame:
    return newest.withColumn("rule", match_rule(F.col("promotions"), F.quarter("period_start")))


def match_first_rule_job(spark: SparkSession, root: str) -> DataFrame:
    r = with_rule(newest_reports(read_table(spark, root, "period_reports")))
    return r.select(
        "entity",
        "period_start",
        F.col("rule.rule").alias("rule"),
        F.col("rule.weights")[0].alias("w1"),
        F.col("rule.weights")[1].alias("w2"),
        F.col("rule.weights")[2].alias("w3"),
        F.col("rule.peak_month").alias("peak_month"),
    )


def _rule_case(field: str) -> str:
    parts = []
    for r in PROMOTION_RULES:
        val = {"rule": f"'{r.name}'", "w1": r.weights[0], "w2": r.weights[1], "w3": r.weights[2],
               "peak": "NULL" if r.peak is None else r.peak}[field]
        parts.append(f"WHEN contains(lower(promotions), '{r.name.lower()}') THEN {val}")
    for q, r in QUARTER_DEFAULTS.items():
        val = {"rule": f"'{r.name}'", "w1": r.weights[0], "w2": r.weights[1], "w3": r.weights[2],
               "peak": "NULL" if r.peak is None else r.peak}[field]
        parts.append(f"WHEN quarter(period_start) = {q} THEN {val}")
    return "(CASE " + " ".join(parts) + " END)"


RULES_CTE = f"""ru AS (
  SELECT nr.*, {_rule_case("rule")} AS rule, {_rule_case("w1")}::DOUBLE AS w1, {_rule_case("w2")}::DOUBLE AS w2,
         {_rule_case("w3")}::DOUBLE AS w3, {_rule_case("peak")}::INT AS peak_month FROM nr)"""

MATCH_FIRST_RULE_SQL = f"""
WITH {NEWEST_REPORTS_CTE}, {RULES_CTE}
SELECT entity, period_start, rule, w1, w2, w3, peak_month FROM ru
"""


def allocate_quarters(reports: DataFrame) -> DataFrame:
    """The monthly report: newest quarter rows, cleaned, allocated by promotion rule, with
    the peak flag and estimated customers."""
    newest = newest_reports(reports)
    clean = newest.select(
        "entity",
        "period_start",
        F.col("promotions").alias("promotion"),
        *[clean_number(src).alias(dst) for src, dst in FIGURES.items()],
        match_rule(F.col("promotions"), F.quarter("period_start")).alias("rule"),
    )
    monthly = disaggregate_quarters(clean, "period_start", "rule", FLOWS, LEVELS)
    est = estimate_customers(F.col("sales_usd_mln"), F.col("avg_order_value_usd"), F.col("repeat_rate"))
    return monthly.withColumn("est_customers", est).select(*MONTHLY_COLUMNS)


def monthly_report(spark: SparkSession, root: str) -> DataFrame:
    return allocate_quarters(read_table(spark, root, "period_reports"))


ALLOCATION_CTE = f"""{NEWEST_REPORTS_CTE}, {RULES_CTE},
al AS (
  SELECT entity, (period_start + to_months(i - 1))::DATE AS month, promotions AS promotion,
         CASE i WHEN 1 THEN w1 WHEN 2 THEN w2 ELSE w3 END AS weight, coalesce(peak_month = i, false) AS is_peak,
         {_clean_sql("total_sales_usd_mln")} * CASE i WHEN 1 THEN w1 WHEN 2 THEN w2 ELSE w3 END AS sales_usd_mln,
         {_clean_sql("gmv_usd_bln")} * CASE i WHEN 1 THEN w1 WHEN 2 THEN w2 ELSE w3 END AS gmv_usd_bln,
         {_clean_sql("gross_profit_usd_mln")} * CASE i WHEN 1 THEN w1 WHEN 2 THEN w2 ELSE w3 END AS gross_profit_usd_mln,
         {_clean_sql("operating_profit_usd_mln")} * CASE i WHEN 1 THEN w1 WHEN 2 THEN w2 ELSE w3 END
           AS operating_profit_usd_mln,
         {_clean_sql("avg_order_value_usd")} AS avg_order_value_usd, {_clean_sql("active_stores_mln")} AS active_stores_mln,
         {_clean_sql("repeat_rate")} AS repeat_rate
  FROM ru, range(1, 4) t(i)),
alloc AS (
  SELECT *, CASE WHEN sales_usd_mln <> 0 AND avg_order_value_usd <> 0 AND repeat_rate <> 0
                 THEN round_even(round_even(sales_usd_mln * 1e6 / avg_order_value_usd, 0) / repeat_rate, 0)::BIGINT END
              AS est_customers
  FROM al)"""

QUARTERLY_REPORT_ALLOCATION_SQL = f"""
WITH {ALLOCATION_CTE}
SELECT {", ".join(MONTHLY_COLUMNS)} FROM alloc
"""


def reconcile_totals(coarse: DataFrame, fine: DataFrame, keys: list[str], value: str, tol: float = 0.01,
                     coarse_name: str = "quarterly_sales", fine_name: str = "monthly_sales") -> DataFrame:
    """Per key present on either side: both sums (nulls ignored), their difference and
    whether it is below ``tol``."""
    a = coarse.groupBy(*keys).agg(F.sum(value).alias(coarse_name))
    b = fine.groupBy(*keys).agg(F.sum(value).alias(fine_name))
    j = a.join(b, keys, "full")
    diff = F.col(fine_name) - F.col(coarse_name)
    return j.select(*keys, coarse_name, fine_name, diff.alias("diff"), F.coalesce(F.abs(diff) < tol, F.lit(False)).alias("ok"))


def reconcile_totals_job(spark: SparkSession, root: str) -> DataFrame:
    reports = read_table(spark, root, "period_reports")
    coarse = newest_reports(reports).select("entity", clean_number("total_sales_usd_mln").alias("sales_usd_mln"))
    fine = allocate_quarters(reports)
    return reconcile_totals(coarse, fine, ["entity"], "sales_usd_mln")


RECONCILE_TOTALS_SQL = f"""
WITH {ALLOCATION_CTE},
q AS (SELECT entity, sum({_clean_sql("total_sales_usd_mln")}) AS quarterly_sales FROM nr GROUP BY 1),
m AS (SELECT entity, sum(sales_usd_mln) AS monthly_sales FROM alloc GROUP BY 1)
SELECT entity, quarterly_sales, monthly_sales, monthly_sales - quarterly_sales AS diff,
       coalesce(abs(monthly_sales - quarterly_sales) < 0.01, false) AS ok
FROM q FULL JOIN m USING (entity)
"""


def quarterly_report_allocation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean, allocate and estimate; check per entity that months add back to quarters;
    write the monthly report as one headed CSV and return it."""
    out = out or run_dir(spark, "quarterly_report_allocation")
    reports = read_table(spark, root, "period_reports").select(
        "entity", "quarter", "reported_at", "promotions", *FIGURES
    )
    monthly = materialize(spark, allocate_quarters(reports), f"{out}/monthly")
    coarse = newest_reports(reports).select("entity", clean_number("total_sales_usd_mln").alias("sales_usd_mln"))
    check = reconcile_totals(coarse, monthly, ["entity"], "sales_usd_mln")
    write_parquet(check, f"{out}/reconciliation")
    write_csv(monthly.orderBy("entity", "month"), f"{out}/monthly_report_csv")
    return monthly


# --- BI export ---------------------------------------------------------------------------

BI_COLUMNS = ["entity", "month", "year", "month_number", "month_name", "quarter_label", "sales_usd_mln", "est_customers", "is_peak"]


def bi_extract(monthly: DataFrame) -> DataFrame:
    m = F.col("month")
    return monthly.select(
        "entity",
        "month",
        F.year(m).alias("year"),
        F.month(m).alias("month_number"),
        F.date_format(m, "MMM").alias("month_name"),
        F.format_string("%04dQ%d", F.year(m), F.quarter(m)).alias("quarter_label"),
        "sales_usd_mln",
        "est_customers",
        "is_peak",
    )


def bi_monthly_extract(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The allocated monthly report with calendar fields, written as one headed CSV
    (replacing any earlier export at the same place)."""
    out = out or run_dir(spark, "bi_monthly_extract")
    extract = materialize(spark, bi_extract(monthly_report(spark, root)), f"{out}/extract")
    write_csv(extract.orderBy("entity", "month"), f"{out}/csv")
    return extract


BI_MONTHLY_EXTRACT_SQL = f"""
WITH {ALLOCATION_CTE}
SELECT entity, month, year(month)::INT AS year, month(month)::INT AS month_number, strftime(month, '%b') AS month_name,
       year(month)::VARCHAR || 'Q' || quarter(month)::VARCHAR AS quarter_label, sales_usd_mln, est_customers, is_peak
FROM alloc
"""


# --- apportioning and customer plans -----------------------------------------------------

YEAR_TOTAL = 1_000_000


def apportion_job(spark: SparkSession, root: str, total: int = YEAR_TOTAL) -> DataFrame:
    m = monthly_report(spark, root).select("entity", "month", "sales_usd_mln", F.year("month").alias("year"))
    out = apportion(m, ["entity", "year"], "month", F.col("sales_usd_mln"), F.lit(total))
    return out.select("entity", "month", "share")


def _apportion_sql(src: str, total: str, keys: str = "entity, year") -> str:
    return f"""(SELECT *, CASE WHEN month = mx
                 THEN {total} - sum(CASE WHEN month <> mx THEN part ELSE 0 END) OVER (PARTITION BY {keys})
                 ELSE part END AS share
  FROM (SELECT *, max(month) OVER (PARTITION BY {keys}) AS mx, floor({total} * CASE WHEN sum(coalesce(sales_usd_mln, 0)) OVER (PARTITION BY {keys}) = 0 THEN 1.0
                                      ELSE coalesce(sales_usd_mln, 0) END
                         / CASE WHEN sum(coalesce(sales_usd_mln, 0)) OVER (PARTITION BY {keys}) = 0
                                THEN count(*) OVER (PARTITION BY {keys})
                                ELSE sum(coalesce(sales_usd_mln, 0)) OVER (PARTITION BY {keys}) END)::BIGINT AS part
        FROM {src}) x)"""


APPORTION_SQL = f"""
WITH {ALLOCATION_CTE},
y AS (SELECT entity, month, year(month) AS year, sales_usd_mln FROM alloc)
SELECT entity, month, share::BIGINT AS share FROM {_apportion_sql("y", "1000000")} a
"""


def yearly_customers(monthly: DataFrame) -> DataFrame:
    """Per (entity, year): N = est_customers of the year's first month with a value."""
    return (
        monthly.where(F.col("est_customers").isNotNull())
        .groupBy("entity", F.year("month").alias("year"))
        .agg(F.min_by("est_customers", "month").alias("customers"))
    )


def new_vs_retained(yearly: DataFrame) -> DataFrame:
    """retention = min(1, N / P) and new = max(0, N - P * retention) against the previous
    present year's count P; the first year or P = 0 gives retention 1 and new = N."""
    prev = F.lag("customers").over(Window.partitionBy("entity").orderBy("year"))
    y = yearly.withColumn("__p", prev)
    first_or_zero = F.col("__p").isNull() | (F.col("__p") == 0)
    retention = F.when(first_or_zero, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.col("customers") / F.col("__p")))
    y = y.withColumn("retention", retention)
    new = F.when(first_or_zero, F.col("customers").cast("double")).otherwise(
        F.greatest(F.lit(0.0), F.col("customers") - F.col("__p") * F.col("retention"))
    )
    return y.select("entity", F.col("year").cast("int").alias("year"), F.col("customers").cast("bigint").alias("customers"),
                    "retention", new.alias("new_customers"))


def new_vs_retained_job(spark: SparkSession, root: str) -> DataFrame:
    return new_vs_retained(yearly_customers(monthly_report(spark, root)))


NEW_VS_RETAINED_CTE = """yc AS (
  SELECT entity, year(month)::INT AS year, arg_min(est_customers, month) AS customers
  FROM alloc WHERE est_customers IS NOT NULL GROUP BY 1, 2),
nvr AS (
  SELECT entity, year, customers::BIGINT AS customers,
         CASE WHEN p IS NULL OR p = 0 THEN 1.0 ELSE least(1.0, customers / p) END AS retention,
         CASE WHEN p IS NULL OR p = 0 THEN customers::DOUBLE
              ELSE greatest(0.0, customers - p * least(1.0, customers / p)) END AS new_customers
  FROM (SELECT *, lag(customers) OVER (PARTITION BY entity ORDER BY year) AS p FROM yc) z)"""

NEW_VS_RETAINED_SQL = f"""
WITH {ALLOCATION_CTE}, {NEW_VS_RETAINED_CTE}
SELECT * FROM nvr
"""


def monthly_new_customer_plan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each year's new customers (integer part) split over that year's months by sales,
    the last month taking the remainder; writes the yearly table and a check that the
    months add up to each year's total."""
    out = out or run_dir(spark, "monthly_new_customer_plan")
    monthly = materialize(spark, monthly_report(spark, root), f"{out}/monthly_report")
    yearly = new_vs_retained(yearly_customers(monthly))
    write_parquet(yearly, f"{out}/yearly_new_vs_retained")
    m = monthly.select("entity", "month", "sales_usd_mln", F.year("month").cast("int").alias("year"))
    m = m.join(yearly.select("entity", "year", F.floor("new_customers").cast("bigint").alias("year_new_customers")),
               ["entity", "year"])
    plan = apportion(m, ["entity", "year"], "month", F.col("sales_usd_mln"), F.col("year_new_customers"), out="new_customers")
    plan = materialize(spark, plan.select("entity", "month", "year", "year_new_customers", "new_customers"), f"{out}/plan")
    check = plan.groupBy("entity", "year").agg(
        F.first("year_new_customers").alias("year_total"), F.sum("new_customers").alias("months_total")
    ).withColumn("ok", F.col("year_total") == F.col("months_total"))
    write_parquet(check, f"{out}/check")
    return plan


MONTHLY_NEW_CUSTOMER_PLAN_SQL = f"""
WITH {ALLOCATION_CTE}, {NEW_VS_RETAINED_CTE},
y AS (SELECT a.entity, a.month, year(a.month)::INT AS year, a.sales_usd_mln, floor(n.new_customers)::BIGINT AS t
      FROM alloc a JOIN nvr n ON n.entity = a.entity AND n.year = year(a.month))
SELECT entity, month, year, t AS year_new_customers, share::BIGINT AS new_customers FROM {_apportion_sql("y", "t")} a
"""


def backcast_cohorts(monthly: DataFrame, rates: DataFrame | None = None, default_rate: float = 0.7) -> DataFrame:
    """Back-cast yearly customers from the last year: ``N(y) = int(N(y+1) / r(y+1))``,
    truncating at every step; a missing rate is ``default_rate``, a zero rate gives null
    from then on.  The recurrence runs per entity over its (bounded) list of years with
    ``aggregate``."""
    span = monthly.groupBy("entity").agg(
        F.min(F.year("month")).alias("y0"), F.max(F.year("month")).alias("y1")
    )
    last_n = (
        monthly.join(span, "entity")
        .where(F.year("month") == F.col("y1"))
        .groupBy("entity")
        .agg(F.sum("est_customers").alias("n_last"))
    )
    years = span.join(last_n, "entity", "left").select(
        "entity", "y1", "n_last", F.explode(F.sequence(F.col("y0"), F.col("y1"))).alias("year")
    )
    if rates is not None:
        years = years.join(rates.select("entity", "year", "rate"), ["entity", "year"], "left")
    else:
        years = years.withColumn("rate", F.lit(None).cast("double"))
    years = years.withColumn("rate", F.coalesce(F.col("rate").cast("double"), F.lit(default_rate)))
    per = years.groupBy("entity", "y1", "n_last").agg(
        F.sort_array(F.collect_list(F.struct("year", "rate")), asc=False).alias("desc")
    )
    init = F.struct(
        F.col("n_last").cast("double").alias("n"),
        F.lit(None).cast("double").alias("next_rate"),
        F.array().cast("array<struct<year:int,customers:bigint>>").alias("out"),
    )

    def step(acc, e):
        n = F.when(acc["next_rate"].isNull(), acc["n"]).when(acc["next_rate"] == 0, F.lit(None).cast("double")).otherwise(
            F.floor(acc["n"] / acc["next_rate"]).cast("double")
        )
        return F.struct(
            n.alias("n"),
            e["rate"].alias("next_rate"),
            F.concat(acc["out"], F.array(F.struct(e["year"].cast("int").alias("year"), n.cast("bigint").alias("customers")))).alias("out"),
        )

    res = per.select("entity", F.aggregate("desc", init, step)["out"].alias("out"))
    return res.select("entity", F.inline("out")).select("entity", F.col("year").cast("int"), "customers")


def backcast_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    return backcast_cohorts(monthly_report(spark, root))


TRAILING_MONTHS, TRAILING_VALUE = 18, 1.8


def override_trailing(monthly: DataFrame, col: str = "repeat_rate", months: int = TRAILING_MONTHS,
                      value: float = TRAILING_VALUE) -> DataFrame:
    """Set ``col`` to ``value`` in every row whose month is at or after the entity's latest
    month minus ``months``, when the entity has more than ``months`` rows."""
    w = Window.partitionBy("entity")
    m = monthly.withColumn("__max", F.max("month").over(w)).withColumn("__n", F.count(F.lit(1)).over(w))
    hit = (F.col("__n") > months) & (F.col("month") >= F.add_months(F.col("__max"), -months))
    return m.select("entity", "month", F.when(hit, F.lit(value)).otherwise(F.col(col)).alias(col), hit.alias("overridden"))


def override_trailing_job(spark: SparkSession, root: str) -> DataFrame:
    return override_trailing(monthly_report(spark, root))


OVERRIDE_TRAILING_SQL = f"""
WITH {ALLOCATION_CTE},
w AS (SELECT entity, month, repeat_rate, max(month) OVER (PARTITION BY entity) AS mx, count(*) OVER (PARTITION BY entity) AS n
      FROM alloc)
SELECT entity, month, CASE WHEN n > 18 AND month >= mx - INTERVAL 18 MONTH THEN 1.8 ELSE repeat_rate END AS repeat_rate,
       (n > 18 AND month >= mx - INTERVAL 18 MONTH) AS overridden
FROM w
"""


DEFAULT_WEIGHT, DEFAULT_REPEAT, DEFAULT_AOV, AOV_FACTOR = 0.3, 2.0, 85.0, 0.9


def lookup_with_default(monthly: DataFrame, start: dt.date = dt.date(2018, 1, 1), end: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Per entity and every month of [start, end]: weight, repeat rate and 0.9 x order
    value from the entity's monthly row, each falling back to its default when the row
    or value is missing."""
    months = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH")))
    grid = monthly.select("entity").distinct().select("entity", months.alias("month"))
    vals = monthly.select("entity", "month", "weight", "repeat_rate", (F.col("avg_order_value_usd") * AOV_FACTOR).alias("aov"))
    j = grid.join(vals, ["entity", "month"], "left")
    return j.select(
        "entity",
        "month",
        F.coalesce("weight", F.lit(DEFAULT_WEIGHT)).alias("weight"),
        F.coalesce("repeat_rate", F.lit(DEFAULT_REPEAT)).alias("repeat_rate"),
        F.coalesce("aov", F.lit(DEFAULT_AOV)).alias("aov"),
        (F.col("weight").isNull() | F.col("repeat_rate").isNull() | F.col("aov").isNull()).alias("from_default"),
    )


def lookup_with_default_job(spark: SparkSession, root: str) -> DataFrame:
    return lookup_with_default(monthly_report(spark, root))


LOOKUP_WITH_DEFAULT_SQL = f"""
WITH {ALLOCATION_CTE},
g AS (SELECT e.entity, m.month::DATE AS month FROM (SELECT DISTINCT entity FROM alloc) e,
      range(DATE '2018-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) m(month))
SELECT g.entity, g.month, coalesce(a.weight, 0.3) AS weight, coalesce(a.repeat_rate, 2.0) AS repeat_rate,
       coalesce(a.avg_order_value_usd * 0.9, 85.0) AS aov,
       (a.weight IS NULL OR a.repeat_rate IS NULL OR a.avg_order_value_usd IS NULL) AS from_default
FROM g LEFT JOIN alloc a USING (entity, month)
"""


# --- forecasts ----------------------------------------------------------------------------

#: Known quarters from which an entity gets a forecast.
LEAST_QUARTERS = 8


def forecast_sales(sales: DataFrame, year: int) -> DataFrame:
    """``entity, quarter_start, forecast_usd_mln`` for the quarters of ``year``, from the
    quarters before it.

    ``sales`` has ``entity, period_start, sales``.  The logarithm of an entity's sales follows
    a straight line, its growth; each quarter of the year lies off that line by its own
    average, the season.  Entities with too few known quarters get null.
    """
    age = month_ordinal("period_start") / 3 - year * 4
    known = sales.where((F.year("period_start") < year) & F.col("sales").isNotNull()).select(
        "entity", F.quarter("period_start").alias("season"), age.alias("age"), "sales", F.when(F.col("sales") > 0, F.log("sales")).alias("size")
    )
    trend = known.groupBy("entity").agg(
        F.count("sales").alias("quarters"), F.avg("sales").alias("mean"),
        F.regr_slope("size", "age").alias("slope"), F.regr_intercept("size", "age").alias("level"),
    )
    line = F.col("level") + F.col("slope") * F.col("age")
    seasons = known.join(trend, "entity").groupBy("entity", "season").agg(F.avg(F.col("size") - line).alias("off"))
    ahead = sales.select("entity").distinct().withColumn("season", F.explode(F.sequence(F.lit(1), F.lit(4))))
    ahead = ahead.withColumn("age", F.col("season") - 1.0).join(trend, "entity", "left").join(seasons, ["entity", "season"], "left")
    size = F.coalesce(F.exp(line + F.coalesce("off", F.lit(0.0))), F.col("mean"))
    return ahead.select(
        "entity", F.make_date(F.lit(year), F.col("season") * 3 - 2, F.lit(1)).alias("quarter_start"),
        F.when(F.col("quarters") >= LEAST_QUARTERS, size).alias("forecast_usd_mln"),
    )


def sales_forecast(spark: SparkSession, root: str, year: int = 2024, out: str | None = None) -> DataFrame:
    """Each entity's quarterly sales of ``year`` beside what earlier reports would have led to
    expect.  The forecast of the year after is written to the table ``out``."""
    reports = read_table(spark, root, "period_reports")
    sales = newest_reports(reports).select("entity", "period_start", clean_number("total_sales_usd_mln").alias("sales"))
    # Entities none of whose quarters can be read appear, too.
    sales = sales.unionByName(reports.select("entity").distinct(), allowMissingColumns=True)
    sales = materialize(spark, sales, run_dir(spark, "quarterly_sales"))
    write_parquet(forecast_sales(sales, year + 1), out or f"{run_dir(spark, 'sales_forecast')}/next_year")
    actual = sales.select("entity", F.col("period_start").alias("quarter_start"), F.col("sales").alias("actual_usd_mln"))
    return forecast_sales(sales, year).join(actual.where("quarter_start is not null"), ["entity", "quarter_start"], "left").select(
        "entity", "quarter_start", "actual_usd_mln", "forecast_usd_mln"
    )
