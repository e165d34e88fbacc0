"""Language identification: held-out accuracy and odd texts."""

import numpy as np
from pyspark.sql import functions as F

from landshift.llm.langid import UNKNOWN, codewords, fit_languages, identify_languages


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_languages(docs.where(held_out), fit_languages(docs.where(~held_out)))
    right, low, high = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"),
                                 F.max("score")).first()
    assert right > 0.97 and 0 <= low <= high <= 1


def test_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "", None),
            (5, "123 !?", "de"), (6, "und der Hund", None), (None, "the dog", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Lang_Pred string")
    model = fit_languages(docs, lang_column="Lang_Pred")
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4, 5, 6, None)] == ["en", "de", UNKNOWN, UNKNOWN, UNKNOWN, "de", "en"]
    assert found[5].ambiguous and found[5].score == 0
    nothing = fit_languages(docs.limit(0), lang_column="Lang_Pred")
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {UNKNOWN}
    one = fit_languages(docs.where("doc_id = 1"), lang_column="Lang_Pred")
    assert {r.lang_pred for r in identify_languages(docs, one).collect()} == {"en", UNKNOWN}


def test_codewords_differ_widely():
    for n in (2, 4, 5, 12, 40):
        code = codewords(n)
        apart = min((code[i] != code[j]).sum() for i in range(n) for j in range(i))
        assert apart >= max(1, code.shape[1] // 5)
        assert (np.abs(code.sum(axis=0)) < n).all()
