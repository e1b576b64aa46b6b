"""Raw search responses and series files, made up for these tests, broken ones included."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from shoplens.plans import imports
from shoplens.sources.storage import run_dir

PAIR = {"item_id": "a", "title": 'Line\nbreak, "quote" é', "price": 1.5, "sold": True, "ended_at": "2024-02-03T04:05:06.000007", "new_field": [1]}
BODIES = {
    1: json.dumps({"total": 2, "itemSummaries": [PAIR, None, {"item_id": "b"}]}),
    2: json.dumps({"total": 2, "itemSummaries": [PAIR, PAIR]})[:-20],
    3: "",
    4: None,
    5: "{}",
    6: json.dumps({"itemSummaries": []}, indent=2),
    7: "<html>Bad gateway</html>",
    8: json.dumps({"itemSummaries": [{"item_id": "c", "price": "free"}]}),
    9: json.dumps({"itemSummaries": [PAIR]}, indent=2),
}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_items_of_whole_responses_only(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        folder = run_dir(spark, "test_responses")
        spark.createDataFrame(list(BODIES.items()), "response_id bigint, body string").write.parquet(f"{folder}/landed")
        items = imports.listing_json_import(spark, f"{folder}/landed", f"{folder}/broken")
        rows = sorted(items.collect(), key=lambda r: (r.response_id, r.position))
        assert [(r.response_id, r.position, r.item_id) for r in rows] == [(1, 1, "a"), (1, 2, None), (1, 3, "b"), (9, 1, "a")]
        for r in (rows[0], rows[3]):
            assert (r.title, r.price, r.sold) == (PAIR["title"], 1.5, True) and r.ended_at == dt.datetime(2024, 2, 3, 4, 5, 6, 7)
        assert set(rows[1].asDict().values()) == {1, 2, None}
        broken = {r.response_id: r.body for r in spark.read.parquet(f"{folder}/broken").collect()}
        assert broken == {i: BODIES[i] for i in (2, 7, 8)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_bad_series_files_do_not_stop_the_others(spark, tmp_path):
    files = {
        "GOOD": 'geo,date,value\nDE,2018-01-01,1.5\nDE,2017-12-31,9\nFR,2024-12-31,.\n',
        "A B+%252F#x": 'geo,date,value\n" N,""o""\nrth ",2020-02-01,-2e3\n',
        "ONLY_HEADER": "geo,date,value\n",
        "EMPTY": "",
        "PAGE": "<html>\n<body>Not found</body>",
        "HALF": "geo,date,value\nDE,2018-01-01,1.5\nDE,2018-0",
        "NO_HEADER": "DE,2018-01-01,1.5\n",
        "WORDS": "geo,date,value\nDE,2018-01-01,many\n",
        "UNLISTED": "geo,date,value\nDE,2018-01-01,7\n",
    }
    for name, text in files.items():
        escaped = name.replace("%", "%25").replace("#", "%23")
        os.mkdir(tmp_path / f"series={escaped}")
        (tmp_path / f"series={escaped}" / "data.csv").write_text(text)
    ids = [*(f for f in files if f != "UNLISTED"), "ABSENT"]
    catalog = spark.createDataFrame([(i, f"Name of {i}") for i in ids], "series_id string, name string")
    problems = run_dir(spark, "test_series")
    out = {tuple(r) for r in imports.series_file_import(spark, str(tmp_path), catalog, problems=problems).collect()}
    assert out == {
        ("GOOD", "Name of GOOD", "DE", dt.date(2018, 1, 1), 1.5),
        ("GOOD", "Name of GOOD", "FR", dt.date(2024, 12, 31), None),
        ("A B+%252F#x", "Name of A B+%252F#x", ' N,"o"\nrth ', dt.date(2020, 2, 1), -2000.0),
    }
    assert {r.series_id: r.reason for r in spark.read.parquet(problems).collect()} == {
        "EMPTY": "empty", "ABSENT": "absent", **dict.fromkeys(["PAGE", "HALF", "NO_HEADER", "WORDS"], "broken")
    }
