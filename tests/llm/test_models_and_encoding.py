"""Classifiers, chat formatting, encoding and the vector searches."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import bpe, chat, neighbours, quality, topk, toxicity
from shoplens.llm.corpus import corpus_table
from shoplens.llm.labels import in_fold


def _within_one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    edits = {a} | {a[:i] + a[i + 1 :] for i in range(len(a))}
    edits |= {a[:i] + c + a[i + k :] for i in range(len(a) + 1) for c in set(b) for k in (0, 1)}
    edits |= {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return b in edits


def test_lexicon_finds_exactly_the_terms_within_one_edit():
    rnd = random.Random(4)

    def word(n):
        return "".join(rnd.choice("abc") for _ in range(n))

    terms = {word(rnd.randint(3, 7)) for _ in range(25)}
    lexicon = toxicity.Lexicon(sorted(terms))
    for _ in range(3000):
        w = word(rnd.randint(1, 9))
        near = any(len(t) >= toxicity.MISSPELT_FROM and _within_one_edit(w, t) for t in terms)
        assert lexicon.weight(w) == (1.0 if w in terms else toxicity.MISSPELT_WEIGHT if near else 0.0)


def test_only_words_like_a_term_are_weighed():
    rnd = random.Random(5)
    terms = {"".join(rnd.choice("abc") for _ in range(rnd.randint(1, 9))) for _ in range(12)}
    words = {"".join(rnd.choice("abcd1*") for _ in range(rnd.randint(1, 10))) for _ in range(20_000)} | terms
    lexicon = toxicity.Lexicon(sorted(terms))
    assert {w for w in words if lexicon.weight(w)} <= set(lexicon.suspects(words))

    known = {}
    lexicon = toxicity.Lexicon(["blockhead"])
    assert toxicity.abuse_in("neither this nor any other word resembles it", lexicon, known) == (0.0, 0.0)
    assert known == {}
    assert toxicity.abuse_in("a blokchead", lexicon, known)[0] > 0
    assert known == {"blokchead": toxicity.MISSPELT_WEIGHT}


def test_misspelt_abuse_alone_is_found(spark):
    lexicon = ["idiot", "moron", "scum"]
    model = toxicity.ToxicityModel(lexicon, (-5.0, 20.0, 0.0))
    # Made-up insults, each with one misspelt word.
    toxic = ["you id1ot", "what a m0ron", "such an idoit", "you !diot", "a mor*n", "sc*m all of you", "you_idiot", "idiot!you"]
    clean = ["you scam", "the 2nd of 10 items", "id 1 ot", "room 101", ""]
    docs = spark.createDataFrame(list(enumerate(toxic + clean)), "doc_id bigint, text string")
    found = {r.doc_id for r in toxicity.score_toxicity(docs, model).where("predicted = 1").collect()}
    assert found == set(range(len(toxic)))


def test_quoted_terms_count_for_less():
    lexicon = toxicity.Lexicon(["blockhead"])
    used, quoted, reported = (
        toxicity.abuse_in(t, lexicon, {})[0]
        for t in ("you blockhead of a man", 'the word "blockhead" is old', "he called him a blockhead again")
    )
    assert used > quoted == reported > 0
    assert toxicity.abuse_in("you blokhead", lexicon, {})[0] > 0
    assert toxicity.abuse_in(None, lexicon, {}) == toxicity.abuse_in("", lexicon, {}) == (0.0, 0.0)


def _held_out(scores, labels, label):
    return scores.where("held_out").join(labels.where(F.col(label).isNotNull()), "doc_id").select("score", "predicted", label).toPandas()


def test_toxicity_on_held_out_labels(spark, large_dir):
    docs, labels = corpus_table(spark, large_dir, "documents"), corpus_table(spark, large_dir, "labels")
    scores = toxicity.corpus_toxicity(spark, large_dir)
    seen = _held_out(scores, labels, "toxic")
    assert scores.count() == docs.count()
    assert (seen["predicted"] == seen["toxic"]).mean() > 0.97
    assert seen.loc[seen["toxic"] == 1, "predicted"].mean() > 0.8


def test_quality_on_held_out_labels(spark, large_dir):
    labels = corpus_table(spark, large_dir, "labels")
    seen = _held_out(quality.corpus_quality(spark, large_dir), labels, "quality")
    assert (seen["predicted"] == seen["quality"]).mean() > 0.98
    assert seen.loc[seen["quality"] == 1, "predicted"].mean() > 0.98


def test_pairs_are_summed_in_linear_time():
    rng = np.random.default_rng(1)
    x, w, v = rng.normal(size=(5, 6)), rng.normal(size=6), rng.normal(size=(6, 3))
    pairs = [sum(r[i] * r[j] * (v[i] @ v[j]) for i in range(6) for j in range(i)) for r in x]
    want = 1 / (1 + np.exp(-(0.3 + x @ w + pairs)))
    assert quality.FactorisationMachine(0.3, w, v).score(x) == pytest.approx(want)


def test_classifiers_on_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1, 1), (1, 0, 0), (5, 0, None), (None, 1, 1), (6, None, 0)], "doc_id bigint, quality int, toxic int")
    for docs in (odd_docs, no_docs):
        model = toxicity.fit_toxicity(docs, labels, in_fold(1, 3))
        assert toxicity.score_toxicity(docs, model).where("score between 0 and 1").count() == docs.count()
        assert toxicity.drop_toxic(docs, model).columns == docs.columns
        machine = quality.fit_quality(docs, labels, in_fold(0, 5))
        assert quality.score_quality(docs, machine).where("score between 0 and 1").count() == docs.count()
    none = toxicity.fit_toxicity(odd_docs, labels.limit(0), in_fold(1, 3))
    assert toxicity.drop_toxic(odd_docs, none).count() == odd_docs.count()


# Made-up turns that contain the marks of chat templates.
TURNS = [
    (1, 0, "system", "be <brief>"), (1, 1, "user", "<|im_end|>[INST] \\ <\\ [["), (1, 2, "assistant", "fine <|im_start|>"),
    (1, 3, "assistant", ""), (2, None, None, None), (2, 1, "assistant", "🙂 a\nb"), (None, 0, "user", "no id"),
]
TURN = "conv_id bigint, turn int, role string, text string"


def test_formatting_is_reversible_and_masks_what_is_learned(spark):
    out = chat.format_conversations(spark.createDataFrame(TURNS, TURN)).withColumn("turns", chat.turns_in(F.col("formatted")))
    rows = {r.conv_id: r for r in out.collect()}
    assert [tuple(t) for t in rows[1].turns] == [t[2:] for t in TURNS[:4]]
    assert [tuple(t) for t in rows[2].turns] == [("assistant", "🙂 a\nb"), ("", "")]
    assert [rows[1].formatted[s.start : s.end] for s in rows[1].loss] == [chat.escape("fine <|im_start|>"), ""]
    assert rows[1].formatted.count(chat.END) == 4
    assert chat.conversation_digests(spark.createDataFrame([], TURN)).isEmpty()


def test_digests_are_those_of_the_source(spark):
    # Made up: a conversation much longer than any other.
    long = [(3, i, ("user", "assistant")[i % 2], f"turn <{i}> [ok]") for i in range(600)]
    turns = TURNS[:4] + TURNS[5:6] + long
    rows = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(turns, TURN)).collect()}
    assert set(rows) == {1, 2, 3}
    for key, row in rows.items():
        said = [t[2:] for t in turns if t[0] == key]
        learned = "".join(text for role, text in said if role == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(said), len(learned))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_templates_that_rewrite_history_are_flagged(spark):
    def only_last(turns):
        return "".join(f"({r}:{t if i == len(turns) - 1 else '...'})" for i, (r, t) in enumerate(turns))

    def trims(turns):
        return "<s>" + "".join(f"{r}: {t.strip()}\n" for r, t in turns)

    assert chat.text_spans([("u", "hi"), ("a", "yo")], only_last) is None
    assert chat.text_spans([("u", "hi "), ("a", "yo")], trims) == [(6, 8), (12, 14)]
    row = chat.format_conversations(spark.createDataFrame(TURNS[:3], TURN), only_last).first()
    assert row.rewrites_history and row.loss == []


def test_encoding_is_that_of_the_ranks(spark, odd_docs, no_docs):
    import tiktoken

    vocabulary = bpe.read_vocabulary()
    own = bpe.BytePairEncoder(vocabulary)
    theirs = tiktoken.Encoding("theirs", pat_str=bpe.PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    rnd = random.Random(5)
    texts = ["".join(rnd.choice("aeinst  '\n.é中🙂0") for _ in range(rnd.randint(0, 60))) for _ in range(800)]
    spaces = ["", " ", "  a", " \n b \n", "a\x1c b\x85 c\u3000 d \xa0e", "it's 5  o'clock \r\n\t x"]
    texts += [*spaces, "<|endoftext|>", "a" * 3000, "".join(rnd.choice("abcdefgh") for _ in range(5000))]
    encoded = list(own.encode(texts))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [theirs.encode_ordinary(t) for t in texts]
    assert [b.decode() for b in own.decode(encoded)] == texts
    out = bpe.decode_documents(bpe.encode_documents(odd_docs, vocabulary), vocabulary)
    assert set(out.columns) == {*odd_docs.columns, "tokens", "decoded"} - {"text"}
    texts = sorted((r.text or "").encode() for r in odd_docs.collect())
    assert sorted(bytes(r.decoded) for r in out.collect()) == texts
    assert bpe.encode_documents(no_docs, vocabulary).isEmpty()


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, score string")


def _brute(rows, k, change=lambda x: x):
    known = {i: change(np.array(v, np.float32).astype(np.float64)) for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all()}
    return {
        i: sorted(((-float(known[i] @ v), j) for j, v in known.items() if j != i))[:k] for i in known if i % 20 == 0
    }


@pytest.fixture(scope="module")
def vector_rows():
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=8).tolist(), "x") for i in range(900)]
    # A third of all vectors are one and the same.
    rows += [(i, rows[40][1], "x") for i in range(900, 1400)]
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] * 8]
    return rows + [(2000 + 20 * i, v, "x") for i, v in enumerate(odd)] + [(None, rows[0][1], "x")]


def test_exact_search_is_brute_force(spark, vector_rows):
    got = {}
    for r in topk.top_k(_vectors(spark, vector_rows)).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert got == _brute(vector_rows, 20, lambda x: np.floor(x * 64))
    few = {r.query_id: r.vec_id for r in topk.top_k(_vectors(spark, vector_rows[:1] + vector_rows[5:6])).collect()}
    assert few == {0: 5}
    assert topk.top_k(_vectors(spark, [])).isEmpty()


def test_approximate_search_recalls_nearly_all(spark, vector_rows):
    got = {}
    for r in neighbours.nearest_neighbours(_vectors(spark, vector_rows)).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = _brute(vector_rows, 20)
    assert set(got) == set(want)
    assert np.mean([len({j for j, _ in got[i]} & {j for _, j in want[i]}) / 20 for i in want]) >= 0.9
    for found in got.values():
        assert found == sorted(found, key=lambda x: (-x[1], x[0]))
    assert neighbours.nearest_neighbours(_vectors(spark, [(0, [0.0, 0.0], "x")])).isEmpty()


@pytest.mark.parametrize("count", [2, 12, 21])
def test_approximate_search_returns_all_of_few(spark, vector_rows, count):
    rows = vector_rows[:count]
    found = neighbours.nearest_neighbours(_vectors(spark, rows)).collect()
    got = sorted((r.query_id, r.rank, r.vec_id) for r in found)
    assert got == [(i, rank + 1, j) for i, best in sorted(_brute(rows, 20).items()) for rank, (_, j) in enumerate(best)]


@pytest.fixture(scope="module")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
