"""Sequence packing, whitening and conversation repair, on small rows and by brute force."""

from __future__ import annotations

import heapq
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from shoplens.llm import packing, repair, whitening
from shoplens.llm.bpe import read_vocabulary
from shoplens.llm.eigen import eigenvalues_above, leading_eigenpairs


@pytest.mark.parametrize("capacity, lengths", [(2048, (5, 1.2)), (2048, (6.5, 0.5)), (20, (1.5, 0.8))])
def test_fillings_use_every_piece_once_and_waste_little(capacity, lengths):
    drawn = np.random.default_rng(1).lognormal(*lengths, 20_000).astype(int)
    counts = dict(Counter(np.clip(drawn, 1, capacity).tolist()))
    used, sequences = Counter(), 0
    for filling, times in packing.fillings(counts, capacity):
        assert sum(length * n for length, n in filling) <= capacity
        used.update({length: n * times for length, n in filling})
        sequences += times
    assert used == counts
    long = sum(n for length, n in counts.items() if length > capacity / 2)
    assert sequences <= 1.01 * max(long, sum(length * n for length, n in counts.items()) / capacity) + 1


def test_two_pieces_take_the_place_of_the_shortest():
    # 6 and 3 leave a gap of 1; 2 and 2 fill it.
    assert packing.fillings({6: 1, 3: 1, 2: 2}, 10)[0] == ([(6, 1), (2, 2)], 1)
    assert packing.fillings({}) == []
    with pytest.raises(ValueError):
        packing.fillings({11: 1}, 10)


def _packed(docs, capacity):
    return packing.packed(packing.token_pieces(docs, read_vocabulary(), capacity), capacity)


def test_packed_pieces_fill_sequences_without_gaps(odd_docs, no_docs, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "TOGETHER", 3)  # several parts for one length
    out = _packed(odd_docs.repartition(3), 64)
    rows = out.collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter()
    for d in odd_docs.collect():
        ids = [*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % 64 or 64
        cuts = [0, *range(first, len(ids) + 1, 64)]
        want.update((d.doc_id, i, a, tuple(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == want
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64
    whole = {r.sequence_id: r.ids for r in packing.sequences(out).collect()}
    assert {i: len(ids) // 4 for i, ids in whole.items()} == ends
    assert _packed(no_docs, 64).isEmpty()


def test_eigenpairs_equal_those_of_the_library():
    rnd = np.random.default_rng(2)
    for n in range(60):
        size = int(rnd.integers(1, 50))
        a = rnd.normal(size=(size, int(rnd.integers(1, 80))))
        a = a @ a.T if n % 3 else np.diag(rnd.integers(0, 4, size).astype(float))
        want = np.linalg.eigvalsh(a)[::-1]
        k = int(rnd.integers(1, size + 1))
        values, vectors = leading_eigenpairs(a, k)
        assert len(values) == min(k, (want > 1e-9 * want[0]).sum())
        assert np.allclose(values, want[: len(values)], rtol=1e-12, atol=1e-12 * want[0])
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
        assert np.allclose(a @ vectors, vectors * values, atol=1e-11 * max(want[0], 1))
        assert eigenvalues_above(a, 0.37) == (want > 0.37).sum()


VECTOR = "vec_id bigint, embedding array<float>, levels string"


def test_whitened_vectors_have_unit_covariance(spark):
    rnd = np.random.default_rng(3)
    mixed = rnd.normal(size=(400, 6)) @ rnd.normal(size=(6, 6)) * 0.3
    rows = [(i % 390, [float(x) for x in v], "extra") for i, v in enumerate(mixed)]
    nan = float("nan")
    odd = [(1000, None, ""), (1001, [1.0, None, 1.0, 1.0, 1.0, 1.0], ""), (1002, [nan] * 6, ""), (None, [0.5] * 6, ""), (1003, [0.5, 0.25], "")]
    vectors = whitening.quantised(spark.createDataFrame(rows + odd, VECTOR).repartition(4))
    model = whitening.fit_whitening(vectors, 4)
    out = whitening.whiten(vectors, model).collect()
    assert len(out) == 402 and {r.vec_id for r in out} == {*range(390), None, 1003}
    x = np.array([r.levels for r in vectors.collect()])
    n, sums = len(x), x.sum(0)
    assert Counter(r.deviation for r in out) == Counter(int(sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums))) for v in x)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = ((x - x.mean(0)) @ axes / np.sqrt(values))[:, ::-1][:, :4]
    got = np.array([r.whitened for r in out])
    # Rows come in any order, and components with either sign.
    got, want = (np.sort(np.abs(m) @ [1, 10, 100, 1000]) for m in (got, want))
    assert np.allclose(got, want, atol=1e-6)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    assert whitening.identity_error(vectors, model) < 1e-9


def test_whitening_without_variance_or_rows(spark):
    for rows in ([], [(1, [0.5, 0.5], "")], [(1, None, "")], [(i, [0.5, 0.25], "") for i in range(9)]):
        vectors = whitening.quantised(spark.createDataFrame(rows, VECTOR))
        model = whitening.fit_whitening(vectors)
        assert len(model.explained) == 0 and whitening.identity_error(vectors, model) == 0
        assert [r.whitened for r in whitening.whiten(vectors, model).collect()] == [[] for r in rows if r[1]]


SOUND = re.compile(r"(s?(ua)+)?\Z")


def _cheapest(turns):
    """Cost and edits of the cheapest repair, by searching all of them in order of cost."""
    wrong = repair.faults(turns)
    heap = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(turns) and SOUND.match(roles):
            return min([(cost, edits)] + [h[:2] for h in heap if h[0] == cost and h[2] == len(turns) and SOUND.match(h[3])])
        more = [(3, "I", 0, r) for r in "ua"]
        if at < len(turns):
            more.append((4, "D", 1, ""))
            if wrong[at] not in ("blank", "duplicate"):
                extra = 3 * (wrong[at] == "truncated")
                more += [(extra, "K", 1, turns[at][0][:1] or "-"), *((3 + extra, "R", 1, r) for r in "ua")]
        for price, edit, on, role in more:
            if re.match(r"s?(ua)*u?\Z", roles + role):
                heapq.heappush(heap, (cost + price, edits + edit, at + on, roles + role))


def test_repairs_are_the_cheapest(spark):
    # Made-up turns with every kind of fault.
    rnd = random.Random(5)
    said = ["Yes.", "Why", "  ", "", "No! ", "And then,"]
    talks = {
        i: [(rnd.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rnd.choice(said) + "." * rnd.randint(0, 3))
            for _ in range(rnd.randint(1, 5))]
        for i in range(150)
    }
    rows = [(i, 2 * n, *turn) for i, turns in talks.items() for n, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(5)
    out = repair.repair_conversations(repair.structured(turns)).collect()
    assert len(out) == len(talks)
    for r in out:
        turns = talks[r.conv_id]
        assert (r.cost, r.audit) == _cheapest(turns)
        assert SOUND.match("".join(t.role[0] for t in r.repaired))
        wrong = repair.faults(turns)
        assert (r.blank, r.duplicate, r.truncated) == tuple(wrong.count(k) for k in ("blank", "duplicate", "truncated"))
        assert r.gaps == len(turns) - 1
        kept = [t for t, edit in zip(turns, r.audit.replace("I", "")) if edit != "D"]
        assert [text for _, text in kept] == [t.text for t in r.repaired if t.text]


def test_repair_of_odd_conversations(spark):
    # Made-up turns: nulls, repeated rows, a very long conversation, and one without turns.
    long = [(7, n, "ua"[n % 2], f"Turn {n}.") for n in range(5001)]
    rows = [(1, None, None, None), (1, None, "user", "Hi."), (1, 3, "user", "Hi."), (None, 1, "user", "Who?"), (None, 1, "user", "Who?"), *long]
    columns = "conv_id bigint, turn bigint, role string, text string"
    turns = spark.createDataFrame(rows, columns)
    everyone = spark.createDataFrame([(i,) for i in (1, 1, 2, 7, None)], "conv_id bigint")
    out = {r.conv_id: r for r in repair.repair_report(turns, everyone).collect()}
    assert len(out) == 4
    assert (out[1].blank, out[1].duplicate, out[1].gaps, out[1].audit) == (1, 1, 0, "DKDI")
    assert (out[None].duplicate, out[None].illegal, out[None].audit) == (1, 1, "KDI")
    assert out[7].cost == 3 and out[7].audit.count("K") == 5001
    assert (out[2].cost, out[2].audit, out[2].illegal) == (0, "", 0)
    assert repair.repair_report(spark.createDataFrame([], columns), everyone.limit(0)).isEmpty()
