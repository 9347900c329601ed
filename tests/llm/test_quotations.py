from tidyspark.llm import quotations

# Messages invented for this test.
MESSAGES = [
    (10, "Shall we meet\non Monday?\n\nBring tea."),
    (11, "> Shall we  MEET on\n> Monday?\n\nYes, gladly."),
    (12, "> > Shall we meet on Monday?\n>\n> Yes, gladly.\n\nGood."),
    (13, ">> Yes, gladly.\n> never written by anyone\n\nWho said that?"),
    (20, "Shall we meet on Monday?"),
    (21, "> Shall we meet on Monday?\nNo."),
    (30, None),
    (31, "> "),
    (32, "x > y is no quote"),
]


def test_replies_and_own_words(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in MESSAGES], "message_id long, text string, level string")
    rows = {r.message_id: tuple(r) for r in quotations.conversations(df).collect()}
    assert rows == {m[2]: m for m in [
        (10, 0, 10, None, "Shall we meet\non Monday?\n\nBring tea."), (10, 1, 11, 10, "Yes, gladly."), (10, 2, 12, 11, "Good."),
        (10, 2, 13, 11, "Who said that?"), (20, 0, 20, None, "Shall we meet on Monday?"), (20, 1, 21, 20, "No."),
        (30, 0, 30, None, ""), (31, 0, 31, None, ""), (32, 0, 32, None, "x > y is no quote"),
    ]}


def test_long_chain_and_empty_table(spark):
    chain = [(i, (f"> line {i - 1}\n" if i else "") + f"line {i}") for i in range(40)]
    df = spark.createDataFrame(chain, "message_id long, text string")
    assert sorted((r.conversation_id, r.turn, r.message_id) for r in quotations.conversations(df).collect()) == [(0, i, i) for i in range(40)]
    assert quotations.conversations(df.limit(0)).count() == 0


def test_lines_of_a_paragraph_are_linked_too(spark):
    """Messages invented for this test: answers between the lines of a paragraph, and to one line of it."""
    messages = [(1, "First we sail.\nThen we eat.\nThen we sleep."), (2, "> then we  eat.\n\nWhat?"), (3, "> First we sail.\n> Then we eat. Or not"), (4, "> What?\n> nobody wrote this\n\nSoup.")]
    rows = quotations.conversations(spark.createDataFrame(messages, "message_id long, text string")).collect()
    assert sorted((r.message_id, r.reply_to, r.turn) for r in rows) == [(1, None, 0), (2, 1, 1), (3, 1, 1), (4, 2, 2)]
