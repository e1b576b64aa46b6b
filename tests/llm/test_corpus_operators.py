"""Mixing, sharding, repeated passages and near copies, on small rows and by brute force."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from shoplens.llm import lines, mixing, sharding, simhash
from shoplens.llm.components import connected_components

DOC = "doc_id bigint, text string, source string"


def _mix(docs):
    draws = mixing.document_draws(docs)
    return mixing.mix_sizes(draws, mixing.source_cuts(draws)).collect()


def _targets(sizes, share=1.5, epochs=2, weights=(5, 2, 1)):
    """Targets by the rule itself: share out, cap, share out the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, open_, left = dict.fromkeys(names, 0.0), set(names), share * sum(sizes.values())
    while left > 1e-9 and open_:
        part = left / sum(weight[s] for s in open_)
        left = 0.0
        for s in list(open_):
            target[s] += part * weight[s]
            if target[s] >= epochs * sizes[s]:
                left += target[s] - epochs * sizes[s]
                target[s] = epochs * sizes[s]
                open_.discard(s)
    return target


def test_mix_meets_every_target(spark):
    rnd = random.Random(1)
    names = ["hot"] * 12 + ["b", "Z", "é", None, "tiny"]
    rows = [(i, " ".join("w" * rnd.randint(1, 3) for _ in range(rnd.choice([0, 3, 20, 90]))), rnd.choice(names)) for i in range(700)]
    out = _mix(spark.createDataFrame(rows, DOC))
    assert sorted(r.doc_id for r in out) == list(range(700))
    source = {i: s for i, _, s in rows}
    assert all(r["size"] == len(rows[r.doc_id][1].split()) and 0 <= r.taken <= 2 * r["size"] for r in out)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in out:
        s = source[r.doc_id]
        sizes[s] += r["size"]
        taken[s] += r.taken
        target[s] = r.target
    want = _targets(sizes)
    for s in sizes:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - target[s]) <= 0.5
    assert sorted(map(str, out)) == sorted(map(str, _mix(spark.createDataFrame(rows[::-1], DOC).repartition(5))))


def test_mixed_rows_are_whole_documents(spark):
    rows = [(i, "a b c d e", "big" if i % 10 else "small") for i in range(200)]
    docs = spark.createDataFrame(rows, DOC)
    times = Counter(r.doc_id for r in mixing.mix_documents(docs).collect())
    assert max(times.values()) <= 2
    taken = {r.doc_id: r.taken for r in _mix(docs)}
    assert all(times[i] == -(-taken[i] // 5) for i in taken)


def test_mix_of_odd_rows(odd_docs, no_docs):
    assert len(_mix(odd_docs)) == odd_docs.count()
    mixed = mixing.mix_documents(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.where("trim(text) = '' or text is null").isEmpty()
    assert _mix(no_docs) == [] and mixing.mix_documents(no_docs).isEmpty()


def test_slots_are_even_and_stable():
    shards = [f"s{i}" for i in range(20)]
    table = sharding.lookup_table(shards, 5003)
    share = Counter(table)
    assert max(share.values()) - min(share.values()) <= 1
    fewer = sharding.lookup_table(shards[:-1], 5003)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 19)
    assert moved < 0.1 * len(table)
    mixed_up = sharding.lookup_table(shards[::-1], 5003)
    assert [shards[::-1][i] for i in mixed_up] == [shards[i] for i in table]
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            sharding.lookup_table(bad)
    with pytest.raises(ValueError):
        sharding.lookup_table(shards, 5000)


def test_slots_by_written_out_preferences(spark):
    shards, size = ["b", "a", "d", "c"], 31
    wishes = {}
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        start, step = (int.from_bytes(half, "little") for half in (digest[:8], digest[8:]))
        wishes[name] = [(start + k * (step % (size - 1) + 1)) % size for k in range(size)]
        assert sorted(wishes[name]) == list(range(size))
    owner = {}
    for name in itertools.cycle(sorted(shards)):
        if len(owner) == size:
            break
        owner[next(slot for slot in wishes[name] if slot not in owner)] = name
    assert [shards[i] for i in sharding.lookup_table(shards, size)] == [owner[slot] for slot in range(size)]
    docs = spark.range(500).selectExpr("id as doc_id", "'same' as text")
    placed = sharding.place(docs, shards, size).collect()
    assert len(placed) == 500 and {r.slot for r in placed} == set(owner)
    assert all(owner[r.slot] == r.shard for r in placed)


def test_every_row_has_a_shard(odd_docs, no_docs):
    out = sharding.place(odd_docs, ["x", "y", "z"], 101).collect()
    assert len(out) == odd_docs.count() and {r.shard for r in out} <= {"x", "y", "z"}
    assert len({r.slot for r in out if r.doc_id == 1}) == 1
    assert sharding.place(no_docs).isEmpty()


def _without_repeats(docs, window=3):
    """The rule itself, document by document in order of id."""
    seen, out = set(), {}
    for i, text in sorted(docs.items()):
        rows = text.split("\n")
        filled = [k for k, line in enumerate(rows) if line.strip(" ")]
        gone = set()
        for at in range(max(len(filled) - window, 0) + 1 if filled else 0):
            part = filled[at : at + window]
            words = tuple(rows[k].strip(" ") for k in part)
            gone |= set(part) if words in seen else set()
            seen.add(words)
        out[i] = "\n".join(line for k, line in enumerate(rows) if k not in gone)
    return out


def test_repeated_passages_go_once_seen(spark):
    rnd = random.Random(2)
    shared = ["first shared line", "second shared line", " third shared line", "fourth shared line"]
    docs = {}
    for i in range(60):
        body = [f"line {rnd.randint(0, 400)}" for _ in range(rnd.randint(0, 8))]
        at = rnd.randint(0, len(body))
        docs[i] = "\n".join(body[:at] + (shared if i % 3 else []) + ["", *body[at:]])
    docs |= {90: "same\nsame\nsame\nsame\nsame", 91: "two\nlines", 92: "two\nlines", 93: ""}
    out = lines.drop_repeated_lines(spark.createDataFrame(list(docs.items()), "doc_id bigint, text string").repartition(7)).collect()
    assert {r.doc_id: r.text for r in out} == _without_repeats(docs)
    assert all(r.removed_lines == (len(docs[r.doc_id].split("\n")) - len(r.text.split("\n")) if r.text else r.removed_lines) for r in out)


def test_passages_inside_a_line_go_once_seen(spark):
    rnd = random.Random(3)

    def sentence(n):
        return " ".join("".join(rnd.choices("abcdefgh", k=5)) for _ in range(n)) + "."

    passage = " ".join(sentence(n) for n in (17, 16, 17))
    a, b, c, d, e = (sentence(9) for _ in range(5))
    docs = {
        1: f"{a} {passage} {b}",
        2: f"{c}  {d}\n{b} {passage} {a}\n\n{d}",
        3: f"{c} {passage}\n{e}",
        4: f"Yes. No. Yes. {a}",
        5: f"Yes. No. Yes. {b}",
    }
    rows = spark.createDataFrame(list(docs.items()), "doc_id bigint, text string").repartition(3)
    out = {r.doc_id: r.text for r in lines.drop_repeated_lines(rows).collect()}
    assert out == docs | {2: f"{c}  {d}\n{b} {a}\n\n{d}", 3: f"{c}\n{e}"}


def test_passage_without_punctuation_goes_once_seen(spark):
    rnd = random.Random(4)

    def words(n):
        return " ".join("".join(rnd.choices("abcdefgh", k=5)) for _ in range(n))

    passage = words(80)
    docs = {i: f"{words(20)} {passage} {words(20)}" for i in range(6)}
    rows = spark.createDataFrame(list(docs.items()), "doc_id bigint, text string").repartition(3)
    out = {r.doc_id: r.text.split() for r in lines.drop_repeated_lines(rows).collect()}
    assert out[0] == docs[0].split()
    # Words at both ends stay, as pieces there begin or end outside of the passage.
    for i in range(1, 6):
        assert out[i][:20] == docs[i].split()[:20] and out[i][-20:] == docs[i].split()[-20:]
        assert len(out[i]) < 40 + 40


def test_line_dedup_of_odd_rows(odd_docs, no_docs):
    out = lines.drop_repeated_lines(odd_docs)
    assert out.columns == [*odd_docs.columns, "removed_lines"]
    texts = Counter((r.doc_id, r.text) for r in out.collect())
    assert texts == Counter((r.doc_id, r.text) for r in odd_docs.collect())
    assert lines.drop_repeated_lines(no_docs).isEmpty()


def _groups(prints):
    """Smallest id reachable over fingerprints within 3 bits, by comparing all pairs."""
    first = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if first[j] < first[i] and (prints[i] ^ prints[j]).bit_count() <= 3:
                    first[i], changed = first[j], True
    return first


def test_links_find_every_close_fingerprint(spark):
    rnd = random.Random(3)
    prints = []
    for _ in range(12):
        p = rnd.getrandbits(64)
        for _ in range(12):
            for b in rnd.sample(range(64), rnd.randint(0, 4)):
                p ^= 1 << b
            prints.append(p)
    prints = dict(enumerate(dict.fromkeys(prints)))
    signed = {i: p - (1 << 64) if p >> 63 else p for i, p in prints.items()}
    want = _groups(prints)
    # With the usual limit, and with every key split that two fingerprints share.
    for crowded in (simhash.CROWDED, 1):
        links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed.values()], "fingerprint bigint"), crowded)
        assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() <= 3 for r in links.collect())
        component = {r.node: r.component for r in connected_components(links).collect()}
        for i in prints:
            for j in prints:
                same = component.get(signed[i], signed[i]) == component.get(signed[j], signed[j])
                assert same == (want[i] == want[j])


def test_fingerprints_by_their_definition():
    import xxhash

    rnd = random.Random(7)
    texts = [None, "", " \t", "One", "one TWO", "É é\x0bx\u00a0y z"] + [" ".join(rnd.choices("aBcdé", k=rnd.randint(1, 40))) for _ in range(60)]
    for text in texts:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = [w for w in re.split("[\x20\x09-\x0d]+", lower) if w]
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % 2**64 == want


def test_components_of_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(100)]
    star = [(1000, 1000 + i) for i in range(1, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(path + star + [(7, 7)], "a bigint, b bigint")).collect()}
    assert len(found) == 101 + 300
    assert len({found[i] for i in range(101)}) == 1 and len({found[1000 + i] for i in range(300)}) == 1
    assert found[0] != found[1000]
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).isEmpty()


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    out = simhash.group_near_copies(odd_docs)
    assert out.count() == odd_docs.count()
    empty = [r for r in out.collect() if r.fingerprint == 0]
    assert {r.doc_id for r in empty} == {2, 3, 4} and {r["first"]["id"] for r in empty} == {2}
    kept = simhash.drop_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter((r.doc_id, (r.text or "")[:12]) for r in kept.collect()) == Counter(
        {(1, "one two thre"): 1, (1, "another text"): 1, (None, "no id here"): 1, (2, ""): 1, (5, "w0 w1 w2 w3 "): 1, (6, "Ünïcödé 中文 🙂"): 1}
    )
    assert simhash.drop_near_copies(no_docs).isEmpty()
