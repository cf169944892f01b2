"""The chat turns below are made up; some imitate control strings."""
import hashlib

from hypothesis import given
from hypothesis import strategies as st

from lotwise.llm import chat

tricky = st.text(st.sampled_from("<|\\>end\nté"), max_size=12)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a<|b"]), tricky), max_size=6))
def test_turns_round_trip(turns):
    made = chat.render(turns)
    assert chat.read_turns(made.text) == turns
    assert [chat.unescape(made.text[s:e]) for s, e in made.loss] == [t for r, t in turns if r == "assistant"]
    assert not made.rewritten and "".join(made.text[s:e] for s, e in made.spans) == made.text


def test_templates_that_rewrite_history_are_found():
    def last_only(messages):
        return "".join(f"[{r}]{t if i == len(messages) - 1 else '...'}\n" for i, (r, t) in enumerate(messages))

    made = chat.render([("user", "one"), ("assistant", "two"), ("user", "three")], last_only)
    assert made.rewritten == [1, 2]
    assert made.text.endswith("[user]three\n")


def test_conversations(spark, odd):
    table = spark.read.parquet(f"{odd}/conversations.parquet")
    expected = {}
    for r in sorted(table.collect(), key=lambda r: [(x is not None, x) for x in (r.turn, r.role, r.text)]):
        expected.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    rows = chat.conversation_digests(chat.format_conversations(table)).collect()
    assert len(rows) == len(expected)
    for r in rows:
        turns = expected[r.conv_id]
        loss = "".join(t for role, t in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(turns), len(loss))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
