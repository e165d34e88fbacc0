"""Lines shared by many documents, against a direct computation over the same few texts."""

from collections import Counter, defaultdict

import pytest

from landshift.llm.linededup import drop_shared_lines

SCHEMA = "doc_id long, text string, N_LINES string, line int, places int"
SPACE = " \t\n\x0b\f\r"


def direct(docs, least_length, least_documents):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    key = lambda line: line.strip(SPACE).translate(lower)
    holders = defaultdict(list)
    for i, text in docs:
        for k in {key(x) for x in (text or "").split("\n")}:
            holders[k].append(-1 if i is None else i)
    rows = []
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least_length or len(holders[key(x)]) < least_documents
                or max(holders[key(x)]) == (-1 if i is None else i)]
        rows.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return Counter(rows)


@pytest.mark.parametrize("batches, runs_per_level", [(1, 2), (6, 3), (5, 2)])
def test_equals_a_direct_computation(spark, batches, runs_per_level):
    line = lambda k: f"Line {k} of some é length" + "." * (k % 3)
    docs = [(i, "\n".join(line(k) for k in range(60) if (i * 7 + k * k) % (k + 2) == 0)) for i in range(200)]
    docs += [(i, f" \t{line(1).upper()}\r\n\n{line(1)}\n") for i in range(300, 340)]
    docs += [(500, None), (501, ""), (502, "\n\n"), (None, line(2)), (None, line(59) + "\n" + line(2))]
    docs += [(199, line(1)), (199, line(1)), (600, "\n".join(f"only here {k % 5000} and nowhere else" for k in range(20_000)))]
    got = drop_shared_lines(spark.createDataFrame([(i, t, "x", 1, 2) for i, t in docs], SCHEMA), least_length=20,
                            least_documents=5, batches=batches, runs_per_level=runs_per_level).collect()
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got) == direct(docs, 20, 5)
    assert {(r["line"], r.places) for r in got} == {(1, 2)}


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0
