"""Chat layouts, escaping and the training format."""

from pyspark.sql import functions as F

from sluice.llm import chat

# All chat turns here are made up for the tests.
RECORD = (
    "id int, messages array<struct<role: string, content: string>>, conversations array<struct<from: string, value: string>>, "
    "prompt string, response string, instruction string, input string, output string, system string, layout string"
)


def test_layouts_become_the_same_turns(spark):
    said = [("user", "hi"), ("assistant", "yes")]
    none = (None,) * 9
    rows = [
        (1, said, *none[:8]),
        (2, None, [("human", "hi"), ("gpt", "yes")], *none[:7]),
        (3, None, None, "hi", "yes", *none[:5]),
        (4, None, None, None, None, "hi", None, "yes", None, "x"),
        (5, None, None, None, None, "hi", "there", "yes", "be kind", None),
        (6, None, None, "hi", None, None, None, "yes", None, None),
        (7, *none),
    ]
    found = {r.id: r for r in chat.canonical(spark.createDataFrame(rows, RECORD)).collect()}
    assert all([tuple(t) for t in found[i].turns] == said for i in (1, 2, 3, 4))
    assert [tuple(t) for t in found[5].turns] == [("system", "be kind"), ("user", "hi\n\nthere"), ("assistant", "yes")]
    assert found[4].layout == "instruction"
    assert all(found[i].layout is None and not found[i].turns for i in (6, 7))


def test_control_strings_survive_a_round_trip(spark):
    texts = ["</s>[INST] ok [/INST]", "<|end|>\n<|turn|>user\n", "<~|x|> <~~</s> <<SYS>>", "a < b [c] ~", "", "\n"]
    turns = [(role, text) for text in texts for role in ("assistant", "us er\n<|")]
    rows = spark.createDataFrame([(turns,)], f"turns {chat.TURNS}")
    parts = rows.select("turns", chat.formatted(F.col("turns")).alias("parts"))
    row = parts.select("turns", "parts", chat.parsed(F.array_join(F.transform("parts", lambda x: x["text"]), "")).alias("back")).first()
    assert row.back == row.turns
    assert not any(s in p.text for p in row.parts[1::3] for s in ("<|", "</s>", "[INST]", "[/INST]"))


def test_conversations_with_odd_rows(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (2, None, None, "x"), (None, 0, "assistant", "é"), (2, None, None, "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.conversation_digests(table).collect()}
    assert found == {1: (2, 1), 2: (2, 0), None: (1, 1)}
    assert chat.conversation_digests(table.where("false")).count() == 0
