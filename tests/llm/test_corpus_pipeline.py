"""The corpus pipeline: what each stage keeps."""

from collections import Counter

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_on_odd_rows(spark):
    english = "the house on the hill was old and nobody in the town had seen the door open for years"
    french = "la maison sur la colline et personne dans la ville ne savait pourquoi elle restait toujours vide"
    rows = [(1, english, "en", "a", 1), (2, french, "fr", None, 1), (3, english, "en", "b", 1), (3, english, "en", "b", 1),
            (4, None, "en", "a", None), (5, "12 34", None, "a", 1), (None, english + " at all", None, None, 1),
            (6, "and the town was old then as the hill was", "en", "a", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    known = cp.keep_known_languages(spark, docs, "")
    assert Counter(r.doc_id for r in known.collect()) == Counter([1, 2, 3, 3, None, 6])
    single = cp.keep_one_of_each_group(spark, known, "")
    assert {1, 2, 6} <= {r.doc_id for r in single.collect()} <= {1, 2, 6, None}
    mixed = cp.mix(spark, single, "")
    assert mixed.columns == docs.columns and mixed.count() == single.count()
    assert cp.pack(spark, mixed, "").count() == mixed.count()
    for _, stage in cp.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_documents_without_any_language_label_are_kept(spark):
    rows = [(1, "the old house", None, "a", 1), (2, "дом", None, "a", 1), (3, "12 34", None, "a", 1), (4, None, None, "a", 1)]
    kept = cp.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_columns_named_like_those_of_the_operators_keep_their_values(spark):
    names = ["score", "row_key", "Lang_Pred", "ambiguous", "mix_slot", "mix_share", "content", "first_id", "node"]
    text = "the house on the hill was old and nobody in the town had seen the door open for years"
    docs = spark.createDataFrame([(i, f"{text} {'again ' * i}", "en", "a", 1, *[f"{c}{i}" for c in names]) for i in range(3)],
                                 f"{SCHEMA}, {', '.join(f'{c} string' for c in names)}")
    for _, stage in cp.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert set(kept.collect()) <= set(docs.collect()) and kept.count()


def test_run(spark, sf0001):
    assert cp.run(spark, sf0001).select("doc_id").distinct().count() > 100
