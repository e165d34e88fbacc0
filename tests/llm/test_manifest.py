"""The Merkle manifest against trees built by hand over the same few documents."""

import hashlib

import pytest

from landshift.llm.manifest import build_manifest, check_documents, proof_digest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, PLACE int, digest string"
H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def climb(nodes):
    """Root of a list of digests, and the siblings of each on its way up."""
    below = [[] for _ in nodes]
    where = list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf_, at in enumerate(where):
            run = range(at // 8 * 8, min(at // 8 * 8 + 8, len(nodes)))
            below[leaf_] += [nodes[i] for i in run if i != at]
            where[leaf_] = at // 8
        nodes = [H(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], below


def direct(rows):
    """(doc_id, leaf, subroot, root, digest of the siblings) of every row."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: sorted((r for r in rows if r[2] == x), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for x in langs}
    grown = {x: climb([leaf(r) for r in trees[x]]) for x in langs}
    root, ways = climb([grown[x][0] for x in langs])
    return sorted((str(r[0]), leaf(r), grown[x][0], root, H(*below, *way))
                  for x, way in zip(langs, ways) for r, below in zip(trees[x], grown[x][1]))


def document(i, lang, text="some Text"):
    return (i, f"s{i % 3}" if i and i % 5 else None, lang, None if i and i % 7 == 0 else i, text, 1, "d")


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1, "": 8, "é": 64}, {"en": 4700, "de": 513, "fr": 512}])
def test_equals_trees_built_by_hand(spark, sizes):
    rows = [document(k * 10_000 + i * 3, lang) for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [document(None, "en", None), document(3, "en", ""), document(3, "en", None)] * (len(sizes) > 1)
    docs = spark.createDataFrame(rows[::-1], SCHEMA)
    got = check_documents(build_manifest(docs), docs).withColumn("siblings", proof_digest("proof")).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.siblings) for r in got) == direct(rows)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_changed_and_lost_documents_are_found(spark):
    rows = [document(i, "en" if i % 3 else "de", "long text " * 50_000 if i == 5 else "Text") for i in range(100)]
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA))
    now = [(*r[:4], "text" if r[0] % 10 == 1 else r[4], 5, "other") for r in rows if r[0] != 50] + [document(777, "en")]
    got = check_documents(manifest, spark.createDataFrame(now, SCHEMA)).collect()
    assert {r.doc_id for r in got if not r.verified} == {50, *range(1, 100, 10)} and len(got) == 100
    assert [r.doc_id for r in got if r.folded_root is None] == [50]


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    manifest = build_manifest(none)
    assert manifest.root is None and check_documents(manifest, none).count() == 0
