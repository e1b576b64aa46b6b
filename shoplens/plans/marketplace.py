"""Landed marketplace search responses: one row per listed item, search and look-up.

Responses are read with a declared nested schema and flattened with ``posexplode`` (null
and empty arrays give no rows).  An item recurs across responses; its current listing is
the element from the newest response (then the larger response id, then the first
occurrence within that response).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.stats import exact_quantiles
from shoplens.operators.versions import newest_per_key
from shoplens.sources.storage import materialize, run_dir
from shoplens.sources.tables import read_table

ITEM_FIELDS = ["item_id", "title", "price", "currency", "sold", "ended_at", "condition", "seller"]
MAX_LIMIT = 200


def listed_items(responses: DataFrame) -> DataFrame:
    """One row per array element: response fields, 1-based ``position`` and item fields."""
    e = responses.select(
        "response_id", "fetched_at", "query", F.posexplode("item_summaries").alias("pos", "it")
    )
    return e.select(
        "response_id", (F.col("pos") + 1).cast("int").alias("position"), "fetched_at", "query",
        *[F.col(f"it.{f}").alias(f) for f in ITEM_FIELDS],
    )


def latest_listing(items: DataFrame) -> DataFrame:
    """Per item_id the element from the newest response (ties: larger response id, then
    first position)."""
    return newest_per_key(
        items.where(F.col("item_id").isNotNull()),
        ["item_id"],
        [F.col("fetched_at").desc(), F.col("response_id").desc(), F.col("position").asc()],
    )


def sold_search(
    items: DataFrame, keywords: str, as_of: dt.datetime, days_back: int = 30, limit: int = 100
) -> DataFrame:
    """Sold items whose title holds every keyword (case ignored) and that ended within
    ``days_back`` days up to ``as_of``; newest first, at most ``min(limit, 200)``."""
    return _sold(latest_listing(items), keywords, as_of, days_back, limit)


def _sold(cur: DataFrame, keywords: str, as_of: dt.datetime, days_back: int, limit: int) -> DataFrame:
    words = [w.lower() for w in keywords.split()]
    title = F.lower(F.col("title"))
    cond = F.coalesce(F.col("sold"), F.lit(False)) & F.col("ended_at").between(
        F.lit(as_of) - F.expr(f"INTERVAL {int(days_back)} DAYS"), F.lit(as_of)
    )
    for w in words:
        cond = cond & F.coalesce(title.contains(w), F.lit(False))
    hits = cur.where(cond).select("item_id", "title", "price", "currency", "ended_at", "response_id")
    return hits.orderBy(F.col("ended_at").desc(), F.col("item_id").asc()).limit(min(limit, MAX_LIMIT))


def search_parameters(responses: DataFrame) -> tuple[str, dt.datetime]:
    """Default search for a landed set: re-run the most recent landed search (newest
    fetch, then largest response id) as of its fetch time.  Two scalars from one
    aggregate."""
    row = responses.agg(
        F.max_by("query", F.struct("fetched_at", "response_id")).alias("q"), F.max("fetched_at").alias("t")
    ).first()
    return row["q"] or "", row["t"] or dt.datetime(2024, 12, 31)


def marketplace_sold_search(spark: SparkSession, root: str, keywords: str | None = None,
                            as_of: dt.datetime | None = None, days_back: int = 30, limit: int = 100) -> DataFrame:
    responses = read_table(spark, root, "listing_responses")
    if keywords is None or as_of is None:
        q, t = search_parameters(responses)
        keywords = q if keywords is None else keywords
        as_of = t if as_of is None else as_of
    return sold_search(listed_items(responses), keywords, as_of, days_back, limit)


def item_lookup(items: DataFrame, item_id: str) -> DataFrame:
    """The latest listing of one item id (compared exactly); no row if it never occurs."""
    one = latest_listing(items.where(F.col("item_id") == F.lit(item_id)))
    return one.select(*ITEM_FIELDS, "fetched_at", "response_id")


def listing_item_lookup(spark: SparkSession, root: str, item_id: str | None = None) -> DataFrame:
    responses = read_table(spark, root, "listing_responses")
    items = listed_items(responses)
    if item_id is None:
        item_id = items.agg(F.min("item_id")).first()[0] or ""
    return item_lookup(items, item_id)


ITEMS_CTE = """it AS (
  SELECT response_id, fetched_at, query, generate_subscripts(item_summaries, 1) AS position, unnest(item_summaries) AS e
  FROM listing_responses),
fl AS (SELECT response_id, position, fetched_at, query, e.item_id, e.title, e.price, e.currency, e.sold, e.ended_at,
              e.condition, e.seller FROM it),
la AS (SELECT * FROM fl WHERE item_id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_at DESC, response_id DESC, position) = 1)"""

LISTING_ITEM_LOOKUP_SQL = f"""
WITH {ITEMS_CTE}
SELECT item_id, title, price, currency, sold, ended_at, condition, seller, fetched_at, response_id
FROM la WHERE item_id = (SELECT min(item_id) FROM fl)
"""

MARKETPLACE_SOLD_SEARCH_SQL = f"""
WITH {ITEMS_CTE},
p AS (SELECT arg_max(query, (fetched_at, response_id)) AS q, max(fetched_at) AS t FROM listing_responses),
w AS (SELECT unnest(string_split_regex(trim(lower(q)), '\\s+')) AS word FROM p)
SELECT item_id, title, price, currency, ended_at, response_id
FROM la, p
WHERE coalesce(sold, false) AND ended_at BETWEEN t - INTERVAL 30 DAY AND t
  AND NOT EXISTS (SELECT 1 FROM w WHERE word <> '' AND NOT coalesce(contains(lower(title), word), false))
ORDER BY ended_at DESC, item_id LIMIT 100
"""


def price_statistics(listings: DataFrame, by: str) -> DataFrame:
    """Per ``by`` and currency: how many of the ``listings`` sold, and at which prices.

    A null currency is a group of its own.  Null and NaN prices count as sold items but not
    as prices.
    """
    # Null currencies get a key that joins.
    group = [by, "known", "code"]
    current = listings.select(
        by,
        F.col("currency").isNotNull().alias("known"),
        F.coalesce("currency", F.lit("")).alias("code"),
        F.coalesce("sold", F.lit(False)).alias("sold"),
        F.when(F.col("sold") & ~F.isnan("price"), F.col("price")).alias("price"),
    )
    counts = current.groupBy(*group).agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if("sold").alias("sold_items"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
    )
    medians = exact_quantiles(current.where(F.col("price").isNotNull()), group, "price", [0.5])
    return counts.join(medians.select(*group, F.col("q")[0].alias("median_price")), group, "left").select(
        by, F.when(F.col("known"), F.col("code")).alias("currency"), "items", "sold_items", "low_price", "median_price", "high_price"
    )


def price_guide(items: DataFrame) -> DataFrame:
    """Per search and currency: how many of the found items sold, and at which prices.

    Searches compare without outer white space and case.  An item counts once in each
    search that found it, as its newest listing there shows it.
    """
    found = items.where(F.col("item_id").isNotNull()).withColumn(
        "search", F.lower(F.regexp_replace("query", r"^\s+|\s+$", ""))
    )
    current = newest_per_key(
        found,
        ["search", "item_id"],
        [F.col("fetched_at").desc(), F.col("response_id").desc(), F.col("position").asc()],
    )
    return price_statistics(current, "search").select(
        "search", "currency", "items", "sold_items", (F.col("sold_items") / F.col("items")).alias("sell_through"),
        "low_price", "median_price", "high_price",
    )


def marketplace_price_guide(spark: SparkSession, root: str) -> DataFrame:
    return price_guide(listed_items(read_table(spark, root, "listing_responses")))


MARKETPLACE_PRICE_GUIDE_SQL = """
WITH r AS (SELECT lower(regexp_replace(query, '^\\s+|\\s+$', '', 'g')) AS search, fetched_at, response_id,
                  unnest(item_summaries) AS it, unnest(range(len(item_summaries))) AS pos FROM listing_responses),
c AS (SELECT search, it.currency AS currency, coalesce(it.sold, false) AS sold,
             CASE WHEN it.sold AND NOT isnan(it.price) THEN it.price END AS price
      FROM r WHERE it.item_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY search, it.item_id ORDER BY fetched_at DESC, response_id DESC, pos) = 1)
SELECT search, currency, count(*) AS items, count(*) FILTER (WHERE sold) AS sold_items,
       count(*) FILTER (WHERE sold) / count(*) AS sell_through,
       min(price) AS low_price, median(price) AS median_price, max(price) AS high_price
FROM c GROUP BY 1, 2
"""


# --- searching titles by pieces of words --------------------------------------------------

#: Letters of a piece.  Shorter words are one piece.
PIECE = 3


def _pieces(text: F.Column, size: int = PIECE) -> F.Column:
    """Every run of ``size`` letters in ``text``, once."""
    letters = F.filter(F.split(text, ""), lambda c: c != "")
    runs = letters
    for k in range(1, size):
        runs = F.zip_with(runs, F.slice(letters, k + 1, F.greatest(F.size(letters), F.lit(1))), lambda a, b: F.concat(a, b))
    return F.array_distinct(F.filter(runs, lambda run: run.isNotNull()))


def _word_pieces(words: F.Column) -> F.Column:
    """The pieces of which a title that contains all ``words`` must contain each."""
    return F.array_distinct(F.flatten(F.transform(words, lambda w: F.when(F.length(w) <= PIECE, F.array(w)).otherwise(_pieces(w)))))


def titles_containing(searches: DataFrame, key: str, listings: DataFrame) -> DataFrame:
    """``key`` of each search beside every one of ``listings`` whose title contains all of its
    ``words``, also inside longer words.  Case is ignored, accents count.

    A title is only compared with the searches whose rarest piece it has, so that common
    words cost nothing.  Searches without words find nothing.  ``listings`` is read twice.
    """
    low = searches.select(key, F.transform("words", lambda w: F.lower(w)).alias("words")).where(F.size("words") > 0)
    wanted = low.select(key, "words", F.explode(_word_pieces(F.col("words"))).alias("piece"))
    sizes = sorted(r[0] for r in wanted.select(F.length("piece")).distinct().collect())  # at most PIECE
    if not sizes:
        return listings.limit(0).join(low.select(key).limit(0))
    title = F.lower("title")
    held = listings.where("title is not null").withColumn("piece", F.explode(F.concat(*[_pieces(title, n) for n in sizes])))
    # Cut up, titles take far more room than the planner expects.  On the left of a semi join,
    # or in a merge join, they are never broadcast.
    counts = held.join(wanted.select("piece").distinct(), "piece", "left_semi").groupBy("piece").agg(F.count(F.lit(1)).alias("titles"))
    # A piece that no title has is the rarest, and its search finds nothing.
    rarest = wanted.join(counts, "piece", "left").groupBy(key).agg(
        F.min(F.struct(F.coalesce("titles", F.lit(0)).alias("titles"), "piece")).alias("rarest"), F.first("words").alias("words")
    )
    spark = listings.sparkSession
    rarest = materialize(spark, rarest.select(key, "words", F.col("rarest.piece").alias("piece")), run_dir(spark, "rarest_pieces"))
    found = held.join(rarest.select("piece").distinct(), "piece", "left_semi").join(rarest.hint("merge"), "piece")
    # The title stands beside each word, as the planner overlooks columns that only a lambda names.
    pairs = F.arrays_zip(F.col("words").alias("word"), F.array_repeat(title, F.size("words")).alias("title"))
    return found.where(F.forall(pairs, lambda pair: F.contains(pair["title"], pair["word"]))).drop("piece", "words")


def catalog_market_check(products: DataFrame, items: DataFrame) -> DataFrame:
    """Per catalog product and currency, what marketplace items named like it sell for.

    An item is named like a product if its title contains every word of the product's name;
    parts of the name with a digit are numbers and sizes, not words.  Prices are not
    converted, so each currency stands apart.  Products without such items do not appear.
    """
    spark = items.sparkSession
    listings = materialize(spark, latest_listing(items), run_dir(spark, "current_listings"))
    words = F.filter(F.split(F.lower("name"), r"\s+"), lambda w: (w != "") & ~w.rlike("[0-9]"))
    # Products whose names differ in numbers only share their items, which are looked for once.
    named = products.where("product_id is not null").select("product_id", "price", F.array_sort(F.array_distinct(words)).alias("words"))
    named = named.withColumn("named", F.array_join("words", " "))
    found = titles_containing(named.select("named", "words").distinct(), "named", listings.select("title", "price", "currency", "sold"))
    found = materialize(spark, found.drop("title"), run_dir(spark, "named_listings"))
    return price_statistics(found, "named").join(named.select("named", "product_id", "price"), "named").select(
        "product_id", "currency", "price", "items", "sold_items", "median_price"
    )


def catalog_market_check_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_market_check(read_table(spark, root, "products"), listed_items(read_table(spark, root, "listing_responses")))


CATALOG_MARKET_CHECK_SQL = f"""
WITH {ITEMS_CTE},
p AS (SELECT product_id, price, list_filter(string_split_regex(lower(name), '\\s+'), lambda w: w <> '' AND NOT regexp_matches(w, '[0-9]')) AS words
      FROM products),
m AS (SELECT p.product_id, p.price AS own, la.* FROM p JOIN la
      ON len(words) > 0 AND len(list_filter(words, lambda w: NOT contains(lower(title), w))) = 0 AND title IS NOT NULL)
SELECT product_id, currency, any_value(own) AS price, count(*) AS items, count(*) FILTER (WHERE sold) AS sold_items,
       median(price) FILTER (WHERE sold AND NOT isnan(price)) AS median_price
FROM m GROUP BY product_id, currency
"""

#: Parts of each table of a search index.
INDEX_PARTS = 64


def _part(c: str) -> F.Column:
    return F.pmod(F.xxhash64(c), F.lit(INDEX_PARTS)).cast("int")


def write_search_index(items: DataFrame, folder: str) -> None:
    """The current listings, and which of them have each piece in their title, as two tables
    cut into parts, for :func:`search_index`."""
    listings = latest_listing(items).withColumn("part", _part("item_id"))
    listings.repartition("part").write.partitionBy("part").parquet(f"{folder}/listings")
    stored = items.sparkSession.read.parquet(f"{folder}/listings")
    pieces = stored.select("item_id", F.explode(_pieces(F.lower("title"))).alias("piece")).withColumn("part", _part("piece"))
    pieces.repartition("part").sortWithinPartitions("part", "piece").write.partitionBy("part").parquet(f"{folder}/pieces")


def search_index(
    spark: SparkSession, folder: str, keywords: str, as_of: dt.datetime, days_back: int = 30, limit: int = 100
) -> DataFrame:
    """:func:`sold_search` on an index: only titles that have every piece of the keywords are
    read.  Keywords shorter than a piece are only compared with what the others find; if
    there are no others, all listings are read."""
    listings = spark.read.parquet(f"{folder}/listings")
    low = [w.lower() for w in keywords.split()]
    pieces = sorted({w[i : i + PIECE] for w in low for i in range(len(w) - PIECE + 1)})
    if pieces:
        table = spark.createDataFrame([(p,) for p in pieces], "piece string")
        parts = [r[0] for r in table.select(_part("piece")).distinct().collect()]
        having = spark.read.parquet(f"{folder}/pieces").where(F.col("part").isin(parts) & F.col("piece").isin(pieces))
        ids = having.groupBy("item_id").count().where(F.col("count") == len(pieces)).select("item_id", _part("item_id").alias("part"))
        listings = listings.join(ids, ["part", "item_id"], "left_semi")
    return _sold(listings, keywords, as_of, days_back, limit)
