import hashlib

from tillroll.llm.chat import conversation_digest, format_conversations, marked_turns, read_back, render

# Made-up turns that look like the template's own control strings.
TRICKY = ["\\### Assistant: </turn> ok", "### assistant: x </turn>\n", "\\", "", ":", "a", "b </turn>", " </turn>\n", "é\n\n"]


def test_every_turn_is_found_and_restored():
    turns = [(role, text) for text in TRICKY for role in ("user", "assistant", "we: ird", "")]
    out = render(turns, marked_turns)
    spans = [{"start": a, "text_start": b, "text_end": c, "trained": role == "assistant"} for (a, b, c, _), (role, _) in zip(out.spans, turns)]
    assert read_back(out.text, spans) == (turns, "".join(TRICKY))
    assert [a for a, *_ in out.spans[1:]] == [d for *_, d in out.spans[:-1]]


def test_templates_that_rewrite_history_are_marked():
    count_first = lambda turns: f"{len(turns)} turns\n" + marked_turns(turns)
    last_only = lambda turns: "".join(t if i == len(turns) - 1 else "..." for i, (_, t) in enumerate(turns))
    for template in (count_first, last_only):
        assert render([("user", "hello"), ("assistant", "hi")], template).rewrites_history
    assert not render([("user", "hello"), ("assistant", "hi")], lambda turns: "<s>" + marked_turns(turns)).rewrites_history


def test_long_conversations_give_the_same_as_short_steps():
    """Made-up turns; the second template numbers them, so no turn can be rendered out of its place."""
    turns = [(("user", "assistant")[i % 2], f"<{i}> said\\") for i in range(60)]
    numbered = lambda turns: "".join(f"[{i}]{role}: {text}\n" for i, (role, text) in enumerate(turns))
    for template in (marked_turns, numbered):
        found = render(turns, template)
        assert found.text == template(turns) and not found.rewrites_history and len(found.spans) == 60
        assert all(found.text[: d] == template(turns[: i + 1]) for i, (*_, d) in enumerate(found.spans))
    assert [found.text[b:c] for _, b, c, _ in found.spans] == [text for _, text in turns]


def test_digests_match_the_input(spark):
    rows = [(1, 1, "assistant", "a\\b"), (1, 0, "user", None), (1, 2, "assistant", "é"), (1, 2, "assistant", "é"), (2, None, None, "x"), (None, 0, "user", "y")]
    df = spark.createDataFrame([(*r, "z") for r in rows], "conv_id long, turn int, role string, text string, turns string")
    got = {r.conv_id: r for r in conversation_digest(df).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1][1:5] == (4, digest("user\n\nassistant\na\\b\nassistant\né\nassistant\né\n"), 5, digest("a\\béé"))
    assert got[2][1:5] == (1, digest("\nx\n"), 0, digest("")) and got[None].n_turns == 1
    assert conversation_digest(df.limit(0)).count() == 0 == format_conversations(df.limit(0)).count()
