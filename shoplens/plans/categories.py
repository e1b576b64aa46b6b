"""Category jobs over the top-category lists of quarterly reports and the catalog.

Report lists are comma-separated text; they are split, trimmed and normalised with array
functions inside the JVM.  The catalog vocabulary is bounded by the catalog, so it is
carried to every report row as one array (a single broadcast row) rather than joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import category_key, clean_number, keyed_uniform, split_list, with_row
from shoplens.operators.allocation import match_rule
from shoplens.plans.reports import FIGURES, NEWEST_REPORTS_CTE, RULES_CTE, _clean_sql, allocate_quarters, newest_reports
from shoplens.sources.tables import read_table

LISTED_SQL = "list_filter(list_transform(string_split({c}, ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '')"
KEY_SQL = "replace(lower({c}), ' and ', ' & ')"
PRODUCT_KEY_SQL = "replace(lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')), ' and ', ' & ')"


def listed_keys(c: str = "top_categories") -> Column:
    """The normalised keys of a comma list (trimmed, blanks dropped, lower-cased,
    ' and ' as ' & '), in list order with repeats."""
    keys = F.transform(split_list(c), lambda x: F.regexp_replace(F.lower(x), " and ", " & "))
    return F.coalesce(keys, F.array().cast("array<string>"))


def vocabulary(products: DataFrame) -> DataFrame:
    """One row holding the sorted array of distinct normalised catalog categories."""
    return products.agg(F.array_sort(F.collect_set(category_key("category"))).alias("vocab"))


def newest(spark: SparkSession, root: str) -> DataFrame:
    return newest_reports(read_table(spark, root, "period_reports"))


# --- vocabulary and checks ---------------------------------------------------------------


def title_words(c: Column) -> Column:
    """Each space-separated word with an upper-case first letter and lower-case rest."""
    return F.initcap(c)


def category_vocabulary_job(spark: SparkSession, root: str) -> DataFrame:
    r = read_table(spark, root, "period_reports")
    per_row = r.select(F.array_distinct(F.transform(split_list("top_categories"), title_words)).alias("cats"))
    return per_row.select(F.explode("cats").alias("category")).groupBy("category").agg(
        F.count(F.lit(1)).alias("reports")
    )


CATEGORY_VOCABULARY_SQL = f"""
WITH r AS (SELECT list_distinct(list_transform({LISTED_SQL.format(c="top_categories")},
                 lambda x: array_to_string(list_transform(string_split(x, ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ')))
                 AS cats FROM period_reports)
SELECT category, count(*) AS reports FROM (SELECT unnest(cats) AS category FROM r) GROUP BY 1
"""


def check_categories_job(spark: SparkSession, root: str) -> DataFrame:
    nr = newest(spark, root)
    vocab = vocabulary(read_table(spark, root, "products"))
    rows = with_row(nr.select("entity", "period_start", F.array_distinct(listed_keys()).alias("keys")), vocab)
    return rows.select(
        "entity", "period_start", F.explode("keys").alias("category_key"), "vocab"
    ).select("entity", "period_start", "category_key", F.array_contains("vocab", F.col("category_key")).alias("known"))


CHECK_CATEGORIES_SQL = f"""
WITH {NEWEST_REPORTS_CTE},
v AS (SELECT DISTINCT {PRODUCT_KEY_SQL.format(c="category")} AS k FROM products),
l AS (SELECT DISTINCT entity, period_start, {KEY_SQL.format(c="unnest(" + LISTED_SQL.format(c="top_categories") + ")")}
                      AS category_key FROM nr)
SELECT entity, period_start, category_key, category_key IN (SELECT k FROM v) AS known FROM l
"""


# --- gamma fit and peak month ------------------------------------------------------------


def category_positions(nr: DataFrame) -> DataFrame:
    """(category_key, 1-based position) for every kept piece of every newest list; keys
    are trimmed and lower-cased."""
    keys = F.transform(split_list("top_categories"), lambda x: F.lower(x))
    return nr.select(F.posexplode(keys).alias("pos", "category_key")).select(
        "category_key", (F.col("pos") + 1).alias("position")
    )


def fit_gamma(positions: DataFrame, key: str = "category_key", value: str = "position") -> DataFrame:
    """Method-of-moments gamma fit per key: shape = mean^2/var, scale = var/mean with the
    population variance; n < 2 gives (2, 0.5) and zero variance gives (2, 0)."""
    g = positions.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.var_pop(value).alias("var")
    )
    shape = F.when(F.col("n") < 2, F.lit(2.0)).when(F.col("var") == 0, F.lit(2.0)).otherwise(
        F.col("mean") * F.col("mean") / F.col("var")
    )
    scale = F.when(F.col("n") < 2, F.lit(0.5)).when(F.col("var") == 0, F.lit(0.0)).otherwise(F.col("var") / F.col("mean"))
    return g.select(key, "n", "mean", "var", shape.alias("shape"), scale.alias("scale"))


def fit_category_gamma_job(spark: SparkSession, root: str) -> DataFrame:
    return fit_gamma(category_positions(newest(spark, root)))


POSITIONS_CTE = f"""pos AS (
  SELECT lower(unnest(l)) AS category_key, generate_subscripts(l, 1) AS position
  FROM (SELECT {LISTED_SQL.format(c="top_categories")} AS l FROM nr) z)"""

FIT_CATEGORY_GAMMA_SQL = f"""
WITH {NEWEST_REPORTS_CTE}, {POSITIONS_CTE},
g AS (SELECT category_key, count(*) AS n, avg(position) AS mean, var_pop(position) AS var FROM pos GROUP BY 1)
SELECT category_key, n, mean, var,
       CASE WHEN n < 2 OR var = 0 THEN 2.0 ELSE mean * mean / var END AS shape,
       CASE WHEN n < 2 THEN 0.5 WHEN var = 0 THEN 0.0 ELSE var / mean END AS scale
FROM g
"""


def category_month_weights(nr: DataFrame) -> DataFrame:
    """(category_key, month of year 1-12, weight, weighted sales) for every month of every
    newest quarter listing the category (each quarter counts a category once)."""
    r = nr.select(
        F.array_distinct(F.transform(split_list("top_categories"), lambda x: F.lower(x))).alias("keys"),
        F.month("period_start").alias("m0"),
        clean_number("total_sales_usd_mln").alias("sales"),
        match_rule(F.col("promotions"), F.quarter("period_start")).alias("rule"),
    )
    e = r.select("keys", "m0", "sales", F.posexplode("rule.weights").alias("i", "weight"))
    e = e.select(F.explode("keys").alias("category_key"), (F.col("m0") + F.col("i")).alias("month"), "weight", "sales")
    return e.select("category_key", "month", "weight", (F.col("sales") * 1e6 * F.col("weight")).alias("wsales"))


def category_peak_month(nr: DataFrame) -> DataFrame:
    """Per category: the month of the year with the largest summed weight (ties to the
    lowest month), that weight, and the weighted sales of all its quarter months."""
    cw = category_month_weights(nr)
    per_month = cw.groupBy("category_key", "month").agg(F.sum("weight").alias("w"))
    peak = per_month.groupBy("category_key").agg(
        F.max_by(F.struct("month", "w"), F.struct(F.col("w"), -F.col("month"))).alias("p")
    )
    sales = cw.groupBy("category_key").agg(F.sum("wsales").alias("weighted_sales"))
    return peak.join(sales, "category_key").select(
        "category_key", F.col("p.month").cast("int").alias("peak_month"), F.col("p.w").alias("peak_weight"), "weighted_sales"
    )


def category_peak_month_job(spark: SparkSession, root: str) -> DataFrame:
    return category_peak_month(newest(spark, root))


CATEGORY_WEIGHTS_CTE = f"""{RULES_CTE},
cw AS (
  SELECT unnest(list_distinct(list_transform({LISTED_SQL.format(c="top_categories")}, lambda x: lower(x)))) AS category_key,
         month(period_start) + i - 1 AS month,
         CASE i WHEN 1 THEN w1 WHEN 2 THEN w2 ELSE w3 END AS weight,
         {_clean_sql("total_sales_usd_mln")} * 1e6 * CASE i WHEN 1 THEN w1 WHEN 2 THEN w2 ELSE w3 END AS wsales
  FROM ru, range(1, 4) t(i)),
pk AS (
  SELECT category_key, arg_max(month, (w, -month)) AS peak_month, max(w) AS peak_weight
  FROM (SELECT category_key, month, sum(weight) AS w FROM cw GROUP BY 1, 2) z GROUP BY 1),
ws AS (SELECT category_key, sum(wsales) AS weighted_sales FROM cw GROUP BY 1)"""

CATEGORY_PEAK_MONTH_SQL = f"""
WITH {NEWEST_REPORTS_CTE}, {CATEGORY_WEIGHTS_CTE}
SELECT category_key, peak_month::INT AS peak_month, peak_weight, weighted_sales FROM pk JOIN ws USING (category_key)
"""


def seasonal_affinity(gamma: DataFrame, peaks: DataFrame) -> DataFrame:
    """Per category and calendar month: ``raw = shape * s * exp(-d / s)`` with
    ``s = max(scale, 0.1)`` and ``d`` the circular month distance to the peak;
    ``affinity`` normalises raw over all categories of the month."""
    j = gamma.select("category_key", "shape", "scale").join(peaks.select("category_key", "peak_month"), "category_key")
    e = j.select("category_key", "shape", "scale", "peak_month", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    s = F.greatest(F.col("scale"), F.lit(0.1))
    a = F.abs(F.col("month") - F.col("peak_month"))
    d = F.least(a, 12 - a)
    raw = F.col("shape") * s * F.exp(-d / s)
    e = e.select("category_key", F.col("month").cast("int").alias("month"), raw.alias("raw"))
    # Normalising window per calendar month: twelve partitions of catalog-bounded size.
    return e.withColumn("affinity", F.col("raw") / F.sum("raw").over(Window.partitionBy("month")))


def seasonal_affinity_job(spark: SparkSession, root: str) -> DataFrame:
    nr = newest(spark, root)
    return seasonal_affinity(fit_gamma(category_positions(nr)), category_peak_month(nr))


SEASONAL_AFFINITY_SQL = f"""
WITH {NEWEST_REPORTS_CTE}, {POSITIONS_CTE}, {CATEGORY_WEIGHTS_CTE},
g AS (SELECT category_key, count(*) AS n, avg(position) AS mean, var_pop(position) AS var FROM pos GROUP BY 1),
f AS (SELECT category_key, CASE WHEN n < 2 OR var = 0 THEN 2.0 ELSE mean * mean / var END AS shape,
             CASE WHEN n < 2 THEN 0.5 WHEN var = 0 THEN 0.0 ELSE var / mean END AS scale FROM g),
r AS (SELECT f.category_key, m::INT AS month,
             shape * greatest(scale, 0.1)
               * exp(-least(abs(m - peak_month), 12 - abs(m - peak_month)) / greatest(scale, 0.1)) AS raw
      FROM f JOIN pk USING (category_key), range(1, 13) t(m))
SELECT category_key, month, raw, raw / sum(raw) OVER (PARTITION BY month) AS affinity FROM r
"""


# --- category mixes ----------------------------------------------------------------------

LISTED_SHARE = 0.8


def category_mix(nr: DataFrame, products: DataFrame, listed_share: float = LISTED_SHARE) -> DataFrame:
    """Per quarter and vocabulary category: listed ones share ``listed_share`` equally and
    the rest share the remainder; all equal when none or all are listed."""
    rows = with_row(nr.select("entity", "period_start", F.array_distinct(listed_keys()).alias("keys")), vocabulary(products))
    rows = rows.withColumn("listed", F.array_intersect("keys", "vocab")).withColumn("L", F.size("listed")).withColumn(
        "V", F.size("vocab")
    )
    e = rows.select("entity", "period_start", "listed", "L", "V", F.explode("vocab").alias("category_key"))
    mixed = (F.col("L") > 0) & (F.col("L") < F.col("V"))
    w = F.when(~mixed, 1.0 / F.col("V")).when(
        F.array_contains("listed", F.col("category_key")), listed_share / F.col("L")
    ).otherwise((1 - listed_share) / (F.col("V") - F.col("L")))
    return e.select("entity", "period_start", "category_key", w.alias("weight"))


def category_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return category_mix(newest(spark, root), read_table(spark, root, "products"))


CATEGORY_MIX_SQL = f"""
WITH {NEWEST_REPORTS_CTE},
v AS (SELECT DISTINCT {PRODUCT_KEY_SQL.format(c="category")} AS k FROM products),
nv AS (SELECT count(*) AS V FROM v),
l AS (SELECT DISTINCT entity, period_start, {KEY_SQL.format(c="unnest(" + LISTED_SQL.format(c="top_categories") + ")")} AS k
      FROM nr),
lk AS (SELECT entity, period_start, k FROM l WHERE k IN (SELECT k FROM v)),
q AS (SELECT nr.entity, nr.period_start, (SELECT count(*) FROM lk WHERE lk.entity = nr.entity AND lk.period_start = nr.period_start) AS L
      FROM nr)
SELECT q.entity, q.period_start, v.k AS category_key,
       CASE WHEN NOT (L > 0 AND L < V) THEN 1.0 / V
            WHEN EXISTS (SELECT 1 FROM lk WHERE lk.entity = q.entity AND lk.period_start = q.period_start AND lk.k = v.k)
              THEN 0.8 / L
            ELSE 0.2 / (V - L) END AS weight
FROM q, v, nv
"""


def ranked_category_mix(nr: DataFrame, products: DataFrame) -> DataFrame:
    """Linear rank weights ``(L - position) / (L (L + 1) / 2)`` over the listed categories
    found in the vocabulary, first occurrences only."""
    rows = with_row(nr.select("entity", "period_start", listed_keys().alias("keys")), vocabulary(products))
    kept = F.array_distinct(F.filter("keys", lambda k: F.array_contains(F.col("vocab"), k)))
    r = rows.select("entity", "period_start", kept.alias("kept")).withColumn("L", F.size("kept"))
    e = r.select("entity", "period_start", "L", F.posexplode("kept").alias("position", "category_key"))
    w = (F.col("L") - F.col("position")) / (F.col("L") * (F.col("L") + 1) / 2)
    return e.select("entity", "period_start", "category_key", F.col("position").cast("int").alias("position"), w.alias("weight"))


def ranked_category_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return ranked_category_mix(newest(spark, root), read_table(spark, root, "products"))


RANKED_CATEGORY_MIX_SQL = f"""
WITH {NEWEST_REPORTS_CTE},
v AS (SELECT list(DISTINCT {PRODUCT_KEY_SQL.format(c="category")}) AS vocab FROM products),
k AS (SELECT entity, period_start,
             list_filter(list_transform({LISTED_SQL.format(c="top_categories")}, lambda x: {KEY_SQL.format(c="x")}),
                         lambda x: list_contains(vocab, x)) AS l
      FROM nr, v),
u AS (SELECT entity, period_start, unnest(l) AS category_key, generate_subscripts(l, 1) AS p FROM k),
f AS (SELECT entity, period_start, category_key, min(p) AS p FROM u GROUP BY 1, 2, 3),
o AS (SELECT *, row_number() OVER (PARTITION BY entity, period_start ORDER BY p) - 1 AS position,
             count(*) OVER (PARTITION BY entity, period_start) AS L FROM f)
SELECT entity, period_start, category_key, position::INT AS position, (L - position) / (L * (L + 1) / 2) AS weight FROM o
"""


def match_categories(nr: DataFrame, products: DataFrame) -> DataFrame:
    """Per quarter: distinct active products whose lower-cased category contains any
    listed term; all active products (and a fallback flag) when none match.

    The substring test runs only between the distinct listed terms and the distinct
    product categories -- two bounded vocabularies -- and each product has one category,
    so a quarter's matching products are the sum of its matched categories' counts.
    """
    active = products.where(F.col("is_active")).select(F.lower("category").alias("cat"))
    per_cat = active.groupBy("cat").agg(F.count(F.lit(1)).alias("n"))
    total = active.agg(F.count(F.lit(1)).alias("all_active"))
    terms = nr.select("entity", "period_start", F.explode(F.array_distinct(F.transform(split_list("top_categories"), F.lower))).alias("term"))
    distinct_terms = terms.select("term").distinct()
    term_cat = distinct_terms.join(per_cat.select("cat"), F.col("cat").contains(F.col("term")))
    matched = terms.join(term_cat, "term").select("entity", "period_start", "cat").distinct().join(per_cat, "cat")
    counts = matched.groupBy("entity", "period_start").agg(F.sum("n").alias("m"))
    j = with_row(nr.select("entity", "period_start").join(counts, ["entity", "period_start"], "left"), total)
    m = F.coalesce(F.col("m"), F.lit(0))
    return j.select(
        "entity", "period_start", F.when(m == 0, F.col("all_active")).otherwise(m).cast("bigint").alias("matched"),
        (m == 0).alias("fallback"),
    )


def match_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return match_categories(newest(spark, root), read_table(spark, root, "products"))


MATCH_CATEGORIES_SQL = f"""
WITH {NEWEST_REPORTS_CTE},
t AS (SELECT DISTINCT entity, period_start, lower(unnest({LISTED_SQL.format(c="top_categories")})) AS term FROM nr),
m AS (SELECT t.entity, t.period_start, count(DISTINCT p.product_id) AS n
      FROM t JOIN products p ON p.is_active AND contains(lower(p.category), t.term) GROUP BY 1, 2)
SELECT nr.entity, nr.period_start,
       CASE WHEN coalesce(n, 0) = 0 THEN (SELECT count(*) FROM products WHERE is_active) ELSE n END::BIGINT AS matched,
       coalesce(n, 0) = 0 AS fallback
FROM nr LEFT JOIN m USING (entity, period_start)
"""


# The share of a month's first three listed categories together.
TOP_SHARE = 0.5


def category_sales_plan(monthly: DataFrame, nr: DataFrame, products: DataFrame, seed: int = 42) -> DataFrame:
    """Each month's sales by catalog category, with random weights that add up to 1.

    The first three categories that the quarter's report lists share half in ranked parts;
    all others split the rest, every split equally likely.  Without a listed category all
    weights are equal; without others the listed ones share everything.  Draws depend on
    the seed, shop, month and category only.
    """
    listed = nr.select("entity", "period_start", listed_keys().alias("keys"))
    months = monthly.where(F.col("sales_usd_mln").isNotNull()).select(
        "entity", "month", "sales_usd_mln", F.trunc("month", "quarter").alias("period_start")
    )
    rows = with_row(months.join(listed, ["entity", "period_start"]), vocabulary(products))
    kept = F.array_distinct(F.filter("keys", lambda k: F.array_contains(F.col("vocab"), k)))
    rows = rows.withColumn("top", F.slice(kept, 1, 3)).withColumn("rest", F.array_except("vocab", "top"))

    def part(key):
        return -F.log(keyed_uniform(seed, "rest", "entity", "month", key))

    n = F.size("top")
    u1, u2 = (keyed_uniform(seed, tag, "entity", "month") for tag in ("first", "second"))
    first = F.when(n == 1, TOP_SHARE).when(n == 2, 0.26 + 0.23 * u1).otherwise(0.30 + 0.15 * u1)
    left = TOP_SHARE - F.col("first")
    second = F.when(n == 2, left).otherwise((0.3 + 0.3 * u2) * left)
    rows = (
        rows.withColumn("first", first)
        .withColumn("second", second)
        .withColumn("shares", F.array("first", "second", left - F.col("second")))
        .withColumn("parts", F.aggregate("rest", F.lit(0.0), lambda total, key: total + part(key)))
    )
    each = rows.select("*", F.explode("vocab").alias("category_key"))
    place = F.array_position("top", F.col("category_key")).cast("int")
    top_weight = F.get("shares", place - 1) / F.when(F.size("rest") == 0, TOP_SHARE).otherwise(1.0)
    weight = (
        F.when(n == 0, 1.0 / F.size("vocab"))
        .when(place > 0, top_weight)
        .otherwise((1 - TOP_SHARE) * part("category_key") / F.col("parts"))
    )
    return each.select(
        "entity", "month", "category_key", F.when(place > 0, place).alias("place"), weight.alias("weight"),
        (F.col("sales_usd_mln") * 1e6 * weight).alias("sales_usd"),
    )


def category_sales_plan_job(spark: SparkSession, root: str) -> DataFrame:
    reports = read_table(spark, root, "period_reports")
    monthly = allocate_quarters(reports.select("entity", "quarter", "reported_at", "promotions", *FIGURES))
    return category_sales_plan(monthly, newest_reports(reports), read_table(spark, root, "products"))
