"""Chat formatting: events fold into final texts, and the output reads back exactly."""

import hashlib
import random

from hypothesis import given
from hypothesis import strategies as st

from landshift.llm.chat import FOREIGN_MARKS, ChatTemplate, format_chats
from landshift.llm.queries import formatted_chats

TEMPLATE = ChatTemplate()
# Made-up fragments that combine into control strings, escaped ones and near misses.
FRAGMENTS = [*FOREIGN_MARKS, "<|start|>", "<|message|>", "<|end|>", "<", "\\", "|", "<\\s>", "[", "INST]", "<|end", "é"]


@given(st.lists(st.tuples(st.lists(st.sampled_from(FRAGMENTS)).map("".join), st.lists(st.sampled_from(FRAGMENTS)).map("".join))))
def test_template_reads_back(turns):
    formatted = "".join(TEMPLATE.render(role, text)[0] for role, text in turns)
    assert list(TEMPLATE.parse(formatted)) == turns
    for mark in FOREIGN_MARKS:
        assert mark not in formatted


def test_events_fold_into_messages(spark):
    log = [("c", 1, 1, "delta", "user", "Hel"), ("c", 1, 2, "delta", None, "lo"), ("c", 2, 3, "delta", "assistant", "Bad"),
           ("c", 2, 4, "regenerate", None, "Go"), ("c", 2, 5, "delta", None, "od"), ("c", 1, 6, "edit", None, "Hi"),
           ("c", 3, 7, "delta", "user", "gone"), ("c", 3, 8, "delete", None, None), (None, None, None, None, None, None)]
    random.Random(1).shuffle(log)
    events = spark.createDataFrame([(*r, 0) for r in log], "conv_id string, message int, seq int, kind string, role string, "
                                                           "text string, formatted int")
    found = sorted(format_chats(events).collect(), key=lambda r: (r.conv_id or "", r.message or 0))
    assert [list(TEMPLATE.parse(r.formatted)) for r in found] == [[("", "")], [("user", "Hi")], [("assistant", "Good")]]
    assert [r.formatted[r.loss_start:r.loss_end] for r in found] == ["", "", "Good"]
    assert format_chats(events.limit(0)).count() == 0


def test_digests_of_stored_conversations(spark):
    marks = "</s>[INST] ok [/INST]"
    chats = {1: [("system", "be brief"), ("user", marks), ("assistant", marks), ("user", None), ("assistant", "é\n🙂")],
             2: [(None, "x")] * 3}
    rows = [(c, i if c == 1 else None, role, text) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    found = {r.conv_id: r for r in formatted_chats(spark.createDataFrame(
        rows[::-1], "conv_id long, turn long, role string, text string")).collect()}
    for c, turns in chats.items():
        whole = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        loss = "".join(text or "" for role, text in turns if role == "assistant")
        assert (found[c].n_turns, found[c].loss_chars) == (len(turns), len(loss))
        assert found[c].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert found[c].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
