"""Title search by pieces of words equals a scan of all titles."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re

from shoplens.plans import marketplace
from shoplens.sources.storage import run_dir
from shoplens.sources.tables import read_table

WORDS = ["red", "Shirt", "é", "tv", "42", "a", "lamp", "LED", "cable", "able", "großer", "x"]


def test_searches_find_what_a_scan_finds(spark):
    rnd = random.Random(1)
    titles = [" ".join(rnd.choices(WORDS, k=rnd.randint(0, 6))) for _ in range(300)] + [None, "", "c" * 50_000 + "able"]
    searches = {i: rnd.choices(WORDS + ["absent", "bl"], k=rnd.randint(0, 3)) for i in range(80)}
    listings = spark.createDataFrame(list(enumerate(titles)), "item int, title string")
    asked = spark.createDataFrame(list(searches.items()), "search int, words array<string>")
    found = {(r.search, r.item) for r in marketplace.titles_containing(asked, "search", listings).collect()}
    assert found == {
        (s, i) for s, words in searches.items() for i, t in enumerate(titles)
        if words and t is not None and all(w.lower() in t.lower() for w in words)
    }
    assert marketplace.titles_containing(asked.limit(0), "search", listings).isEmpty()


def test_titles_in_pieces_are_not_broadcast(spark):
    listings = [(i, f"lamp {i} cable") for i in range(50)]
    listings = spark.createDataFrame(listings, "item int, title string")
    asked = spark.createDataFrame([(1, ["lamp"]), (2, ["cable"])], "search int, words array<string>")
    found = marketplace.titles_containing(asked, "search", listings)
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(re.match(r"[\s:+\-]*", line).group()) for line in plan]
    for i, line in enumerate(plan):
        if "BroadcastExchange" in line:
            below = itertools.takewhile(lambda k: depth[k] > depth[i], range(i + 1, len(plan)))
            assert not any("Generate" in plan[k] for k in below)
    assert found.count() == 100


def test_products_that_differ_in_numbers_share_their_items(spark):
    products = [(1, "Red Lamp 1", 5.0), (2, "lamp red 2", 7.0), (3, "Red", 1.0), (4, "44", 2.0)]
    products = spark.createDataFrame(products, "product_id long, name string, price double")
    day = dt.datetime(2024, 1, 1)
    items = [(1, i + 1, day, f"i{i}", title, 10.0 * i, "EUR", True) for i, title in enumerate(["a red lamp", "Red LAMPS", "red"])]
    items = spark.createDataFrame(
        items, "response_id long, position int, fetched_at timestamp_ntz, item_id string, title string, price double, currency string, sold boolean"
    )
    found = marketplace.catalog_market_check(products, items)
    assert {tuple(r) for r in found.collect()} == {
        (1, "EUR", 5.0, 2, 2, 5.0), (2, "EUR", 7.0, 2, 2, 5.0), (3, "EUR", 1.0, 3, 3, 10.0)
    }


def test_index_gives_the_same_as_a_scan(spark, tables_dir):
    items = marketplace.listed_items(read_table(spark, tables_dir, "listing_responses"))
    folder = run_dir(spark, "test_search_index")
    marketplace.write_search_index(items, folder)
    title = items.where("sold and length(title) < 60").orderBy("item_id").first()["title"].split()
    for keywords in ["", title[0], " ".join(title[:2]).upper(), title[-1][1:4], "a", "no such words"]:
        args = (keywords, dt.datetime(2024, 12, 31), 3000, 200)
        plan = marketplace.search_index(spark, folder, *args)
        assert plan.collect() == marketplace.sold_search(items, *args).collect()
