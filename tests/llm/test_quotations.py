"""Tests for reconstructing conversation threads from quoted text. All messages are synthetic."""

import random

from muster.llm.quotations import link_replies, build_transcripts
from muster.runtime.frames import create_small_dataframe
from tests.llm.corpus import to_multiset, generate_text, with_conflicting_columns
from tests.support import disable_partition_coalescing, get_physical_plan

MESSAGE_SCHEMA = "message_id STRING, sent_at BIGINT, role STRING, text STRING"
QUESTION = "How do I rig the mast? The manual\nis silent about it.\n\nThanks."
THREAD = [
    ("ask", 1, "user", QUESTION),
    ("other", 2, "user", "Which paint is best? Thanks."),
    (
        "rewrapped",
        3,
        "assistant",
        "On Monday, Sam wrote:\r\n\r\n> how do I rig\r\n>  the mast? "
        "The manual is\r\n> silent about it.\r\n>\r\n> Thanks.\r\nStart with the forestay.",
    ),
    (
        "nested",
        4,
        "user",
        "It held.\n\n> Sam wrote:\n> > How do I rig the mast?\n"
        "> Start with the forestay.",
    ),
    (
        "inline",
        5,
        None,
        "> How do I rig the mast?\nSlowly.\n> Thanks.\nWelcome, a > b.",
    ),
    (
        "orphan",
        6,
        "user",
        ">> Which paint is best?\n> A reply that was never archived.\nBlue.",
    ),
    ("chance", 7, "user", "> Words from a book that nobody posted. Thanks.\nNice."),
    ("early", 0, "user", "> It held.\nA quote before its original."),
]


def test_links_replies_across_quoting_styles(spark, written_plans):
    turns = link_replies(create_small_dataframe(spark, THREAD, MESSAGE_SCHEMA))
    assert to_multiset(turns.drop("thread", "role")) == to_multiset(
        [
            ("ask", 0, 0, "ask", None, QUESTION),
            ("ask", 1, 1, "rewrapped", "ask", "Start with the forestay."),
            ("ask", 2, 1, "inline", "ask", "Slowly.\nWelcome, a > b."),
            ("ask", 3, 2, "nested", "rewrapped", "It held."),
            ("other", 0, 0, "other", None, "Which paint is best? Thanks."),
            ("other", 1, 1, "orphan", "other", "Blue."),
            ("chance", 0, 0, "chance", None, "Nice."),
            ("early", 0, 0, "early", None, "A quote before its original."),
        ]
    )
    plans = " ".join([*written_plans, get_physical_plan(turns)])
    assert not any(
        operator in plans
        for operator in ("Python", "Arrow", "Pandas", "RDD", "NestedLoop")
    )

    transcripts = (
        build_transcripts(turns, 3, "%s: %s|")
        .where("conversation_id = 'ask'")
        .orderBy("part")
    )
    assert [row.chat for row in transcripts.collect()] == [
        f"user: {QUESTION}|assistant: Start with the forestay.|user: Slowly.\nWelcome, a > b.|",
        "user: It held.|",
    ]


def test_links_partial_sentence_quotes_to_parent(spark, written_plans):
    messages = [
        (
            "ask",
            None,
            "When the wind turns north the old\nmooring line chafes against the bow "
            "cleat all night\nand I cannot sleep. Any ideas?",
        ),
        (
            "plain",
            None,
            "selling two oars and a small anchor cheap come by the north pier",
        ),
        ("unspaced", None, "明天早上我们在码头见面然后一起出海。"),
        (
            "line",
            "ask",
            "> mooring line chafes against the bow cleat all night\nUse a hose.",
        ),
        (
            "rewrapped",
            "ask",
            "> [...] urns North the old mooring\n> line chafes against\nSame.",
        ),
        ("across", "ask", "> cannot sleep. Any\nEarplugs."),
        ("part", "plain", "> and a small anchor\nHow heavy?"),
        ("two words", "plain", "> two oars\nHow long?"),
        ("characters", "unspaced", "> 我们在码头见面\n好。"),
        ("nested", "line", ">> Any ideas?\n> a hose\nWhich kind?"),
        ("ambiguous", None, "> north\nWhere?"),
        (
            "unknown",
            None,
            "> when the wind drops we shall row the whole way home\nFine.",
        ),
        ("early", None, "> the tide tables for next\nNot yet written."),
        ("late", None, "Here are the tide tables for next month."),
    ]
    rows = [
        (message_id, sent_at, "user", text)
        for sent_at, (message_id, _, text) in enumerate(messages)
    ]
    turns = link_replies(create_small_dataframe(spark, rows, MESSAGE_SCHEMA))
    assert to_multiset(turns.select("message_id", "parent_id")) == to_multiset(
        message[:2] for message in messages
    )
    plans = " ".join(written_plans)
    assert not any(
        operator in plans
        for operator in ("Python", "Arrow", "Pandas", "RDD", "NestedLoop")
    )


def test_reconstructs_random_reply_trees(spark):
    rng = random.Random(8)
    bodies = []
    messages = []
    expected = []
    for index in range(400):
        parent_candidates = (
            [None, 0, rng.randrange(index)] if index > 70 else [index - 1]
        )
        parent = rng.choice(parent_candidates) if index else None
        bodies.append(
            f"Hello all. {generate_text(12, index)}.\n{generate_text(5, -index - 1)}."
        )
        quote = "" if parent is None else "\n> " + bodies[parent].replace("\n", "\n> ")
        messages.append((str(index), index, "user", bodies[-1] + quote))
        root, depth = (str(index), -1) if parent is None else expected[parent][:2]
        parent_id = None if parent is None else str(parent)
        expected.append((root, depth + 1, str(index), parent_id, bodies[-1]))
    with disable_partition_coalescing(spark):
        turns = link_replies(
            create_small_dataframe(spark, messages, MESSAGE_SCHEMA).repartition(3)
        )
        rows = (
            turns.orderBy("thread", "position")
            .drop("thread", "position", "role")
            .collect()
        )
    assert rows == sorted(expected, key=lambda row: (int(row[0]), row[1], int(row[2])))


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"{generate_text(8, line)}." for line in range(20_000))
    rows = [
        (None, None, None, None),
        ("empty", None, "user", ""),
        ("twice", 1, "user", "Said twice."),
        ("twice", 1, "user", "Said twice."),
        (None, 2, "user", ">>>\n> Said twice."),
        ("long", 3, "user", long_text),
        ("tie", 3, "user", "> " + long_text.replace("\n", "\n> ") + "\nAgreed."),
    ]
    messages = with_conflicting_columns(
        create_small_dataframe(spark, rows, MESSAGE_SCHEMA)
    )
    messages = messages.selectExpr(
        "*", "1 AS number", "1 AS parent", "1 AS thread", "1 AS lines"
    )
    assert to_multiset(
        link_replies(messages).select("message_id", "parent_id", "position", "text")
    ) == to_multiset(
        [
            (None, None, 0, ""),
            ("empty", None, 0, ""),
            *[("twice", None, 0, "Said twice.")] * 2,
            (None, "twice", 1, ""),
            ("long", None, 0, long_text),
            ("tie", "long", 1, "Agreed."),
        ]
    )


def test_handles_empty_input(spark):
    assert (
        build_transcripts(
            link_replies(create_small_dataframe(spark, [], MESSAGE_SCHEMA))
        ).collect()
        == []
    )
