"""Test preference pair formatting against fixed cases and a reference implementation. All chat turns are synthetic."""

import random
from os.path import commonprefix

from tallyhouse.llm.chat import (
    ChatTemplate,
    format_preferences,
    write_preference_examples,
)
from tests.llm.support import add_conflicting_columns
from tests.support import collect_sorted_rows

MINIMAL_TEMPLATE = ChatTemplate(
    opening="<", separator=">", closing=".", trained_role="a"
)


def make_turns(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def extract_span_texts(text, spans):
    return [text[span.start : span.end] for span in spans]


def test_random_pairs_match_reference_with_one_shuffle_and_no_python_udfs(
    spark, capsys
):
    rng = random.Random(1)

    def random_turns():
        return [
            (rng.choice("ua"), rng.choice(["", "yes", "Yes", "🛒é"]))
            for _ in range(rng.randrange(4))
        ]

    def render(turns):
        return "".join(f"<{role}>{text}." for role, text in turns)

    prefixes = [[("s", "Hi"), *random_turns()] for _ in range(200)]
    pairs = [(prefix + random_turns(), prefix + random_turns()) for prefix in prefixes]
    rows_by_side = [
        [
            (conv_id, step * index, *turn)
            for conv_id, pair in enumerate(pairs)
            for index, turn in enumerate(pair[side])
        ]
        for side, step in [(0, 1), (1, 7)]
    ]
    examples = format_preferences(
        make_turns(spark, rows_by_side[0][::-1]),
        make_turns(spark, rows_by_side[1]),
        MINIMAL_TEMPLATE,
    )

    for row, (chosen, rejected) in zip(
        examples.orderBy("conv_id").collect(), pairs, strict=True
    ):
        prefix_len = len(commonprefix([chosen, rejected]))
        assert (row.n_prompt_turns, row.prompt) == (
            prefix_len,
            render(chosen[:prefix_len]),
        )
        for column, turns in [
            ("chosen", chosen[prefix_len:]),
            ("rejected", rejected[prefix_len:]),
        ]:
            assert row[column] == render(turns)
            assert extract_span_texts(row[column], row[f"{column}_mask"]) == [
                f"{text}." for role, text in turns if role == "a"
            ]

    format_preferences(
        make_turns(spark, rows_by_side[0]), make_turns(spark, rows_by_side[1])
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_handles_edge_case_turns(spark):
    long_text = "word " * 200_000
    chosen = [
        (1, 0, "u", None),
        (1, 0, "u", None),
        (1, None, "a", long_text),
        (1, 5, None, "y"),
        (1, 5, None, "x"),
    ]
    chosen += [(2, 0, "a", "same"), (3, 0, "a", "alone"), (None, 0, "a", "lost")]
    rejected = [(1, 0, "u", ""), (1, 1, "a", "no"), (2, 0, "a", "same")]

    examples = format_preferences(
        make_turns(spark, chosen), make_turns(spark, rejected), MINIMAL_TEMPLATE
    )

    assert collect_sorted_rows(
        examples, "conv_id", "prompt", "chosen", "rejected", "usable"
    ) == [
        (1, "<u>.", f"<>x.<>y.<a>{long_text}.", "<a>no.", True),
        (2, "<a>same.", "", "", False),
        (3, "", "<a>alone.", "", False),
    ]
    assert format_preferences(make_turns(spark, []), make_turns(spark, [])).isEmpty()


def test_only_usable_pairs_are_written(spark, tmp_path):
    for side, answer in [("chosen", "Four"), ("rejected", "Five")]:
        rows = [
            (1, 0, "user", "2 + 2?"),
            (1, 1, "assistant", answer),
            (2, 0, "user", answer),
        ]
        make_turns(spark, rows).write.parquet(f"{tmp_path}/{side}")

    write_preference_examples(
        spark, f"{tmp_path}/chosen", f"{tmp_path}/rejected", f"{tmp_path}/examples"
    )

    [example] = spark.read.parquet(f"{tmp_path}/examples").collect()
    assert example.prompt == "<|im_start|>user\n2 + 2?<|im_end|>\n"
    assert example.chosen == "<|im_start|>assistant\nFour<|im_end|>\n"
    assert extract_span_texts(example.rejected, example.rejected_mask) == [
        "Five<|im_end|>\n"
    ]
