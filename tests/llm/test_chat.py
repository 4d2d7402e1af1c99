from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecastflow.llm.chat import canonical_turns, conversation_records, formatted, formatted_conversations, read_learned, read_turns

# Made-up turns that try to break the template.
PIECES = st.sampled_from(["<", "[", "\\", "|im_end|>", "<|im_start|>", "</s>", "[INST]", "/INST]", "<</SYS>>", "\n", "%0A", "%25", "é", "x"])
TEXTS = st.lists(PIECES, max_size=6).map("".join)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant"]), TEXTS), TEXTS), max_size=4), min_size=1, max_size=60))
def test_formatted_turns_read_back_exactly(spark, chats):
    df = spark.createDataFrame([(chat,) for chat in chats], "turns array<struct<role:string,text:string>>")
    chat = df.select("turns", formatted(F.col("turns")).alias("chat"))
    for row in chat.select("turns", read_turns(F.col("chat.text")).alias("back"), read_learned(F.col("chat.text"), F.col("chat.loss")).alias("learned"),
                           F.regexp_count("chat.text", F.lit(r"<\|im_start\|>")).alias("n")).collect():
        assert row["back"] == row["turns"] and row["n"] == len(row["turns"])
        assert row["learned"] == [turn["text"] for turn in row["turns"] if turn["role"] == "assistant"]


def test_layouts_give_the_same_turns(spark):
    records = ['{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "r"}], "id": 1}',
               '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "r"}]}',
               '{"instruction": "q", "input": "", "output": "r"}', '{"completion": "r", "prompt": "q"}',
               '{"unknown": 1}', None]
    df = spark.createDataFrame([(i, r, 0) for i, r in enumerate(records)], "i int, json string, layout int")
    rows = canonical_turns(df.withColumn("record", F.parse_json("json"))).orderBy("i").collect()
    assert [row["turns"] and [tuple(turn) for turn in row["turns"]] for row in rows] == [[("user", "q"), ("assistant", "r")]] * 4 + [None] * 2
    assert len({row["layout"] for row in rows}) == 5


def test_rows_of_turns_are_ordered_and_nulls_are_empty(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = [(1, 1, "assistant", None), (1, 0, "user", "a"), (None, None, None, "b"), (1, 1, "assistant", None)]
    turns = canonical_turns(conversation_records(spark.createDataFrame(rows, schema))).collect()
    assert {row["conv_id"]: [tuple(t) for t in row["turns"]] for row in turns} == {
        1: [("user", "a"), ("assistant", ""), ("assistant", "")], None: [("", "b")]}
    assert formatted_conversations(spark.createDataFrame([], schema)).count() == 0
