"""Language-model scores: exact plain scores, and a model that knows word order."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from landshift.llm.scoring import SEGMENT_BITS, CountFilter, build_segment, fit_ngrams, score_documents


def words(text):
    return (text or "").encode().lower().split() + [None]


@pytest.mark.parametrize("frequent", [1 << 20, 8])
def test_plain_score_is_exact(spark, frequent):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("the of And a é cat dog sat mat x1 y2".split()) + rng.choice(["", "", "s", str(rng.random())])
                      for _ in range(rng.randrange(90))) for _ in range(80)]
    rows = [(i, t, "x") for i, t in enumerate([None, "", " \x0b ", *texts, texts[0], "never seen"])] + [(None, "The cat", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    model = fit_ngrams(docs.where("doc_id % 3 > 0"), frequent_words=frequent)
    counts = Counter(w for i, t, _ in rows if i and i % 3 for w in words(t))
    n, v = sum(counts.values()), len(counts)
    assert (model.tokens, model.distinct) == (n, v)
    found = {r.doc_id: r for r in score_documents(docs, model).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        own = words(text)
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own)
        assert (found[i].n_tokens, found[i].n_known) == (len(own), sum(w in counts for w in own))
        assert found[i].base_score == pytest.approx(base, rel=1e-9)
        assert base - 0.7 <= found[i].score <= 0
    empty = fit_ngrams(docs.limit(0))
    assert (empty.tokens, empty.distinct) == (0, 0) and score_documents(docs.limit(0), model).count() == 0


def test_known_order_scores_higher(spark):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=120)) for _ in range(60)]
    shuffled = [" ".join(rng.sample(t.split(), 120)) for t in texts]
    model = fit_ngrams(spark.createDataFrame([(t,) for t in texts], "text string"))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts + shuffled)], "doc_id long, text string")
    gain = {r.doc_id: r.score - r.base_score for r in score_documents(docs, model).collect()}
    assert min(gain[i] for i in range(60)) > 50 > 10 > max(gain[i] for i in range(60, 120))


def test_filter_returns_count_levels():
    rng = np.random.default_rng(0)
    keys = np.unique(rng.integers(0, 1 << (64 - SEGMENT_BITS), 20_000, dtype=np.uint64))
    counts = rng.integers(1, 300, len(keys))
    cells = build_segment(keys[::2], counts[::2], 10)
    starts = np.full((1 << SEGMENT_BITS) + 1, len(cells))
    starts[0] = 0
    model = CountFilter(cells, starts, np.zeros(0, np.uint64), np.zeros(0, np.int64))
    level = np.log2(counts).astype(int) + 1
    found = model.levels(keys)
    assert (found[::2] >= level[::2]).all() and (found[::2] == level[::2]).mean() > 0.95 and (found[1::2] > 0).mean() < 0.05


def test_small_slices_keep_every_ngram(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(rng.randrange(200)))) for i in range(60)] + [(60, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole, cut = (fit_ngrams(docs, filter_bytes=n, frequent_words=50) for n in (1 << 27, 1 << 13))
    assert len(whole.slices) == 1 and len(cut.slices) > 2
    assert max(cut.sizes[a:b].sum() for a, b in cut.slices) <= 1 << 10
    assert sorted(score_documents(docs, cut).collect()) == sorted(score_documents(docs, whole).collect())
