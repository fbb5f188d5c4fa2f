"""Test spaced-seed decontamination against a brute-force comparison of every alignment."""

import random
import re

import pytest

from tests.llm.corpora import (
    documents,
    preserves_extra_columns,
    random_words,
    table,
    to_sorted_tuples,
)
from tickloom.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    mark_contamination,
)


def make_benchmark(spark, items):
    return table(spark, "item_id long, text string", items)


def brute_force_contamination(text, items):
    tokens = re.findall(r"\w+", text.lower())
    overlap_positions = set()
    item_ids = set()
    for item_id, item in items:
        width, max_mismatches = (13, 2) if len(item) >= 13 else (len(item), 0)
        for start in range(len(tokens) - width + 1):
            for offset in range(len(item) - width + 1):
                if (
                    width >= 7
                    and sum(
                        a != b
                        for a, b in zip(tokens[start : start + width], item[offset:])
                    )
                    <= max_mismatches
                ):
                    overlap_positions.update(range(start, start + width))
                    item_ids.add(item_id)
    return bool(overlap_positions), len(overlap_positions), sorted(item_ids)


@pytest.mark.parametrize(
    "seeds",
    [SpacedSeeds(), SpacedSeeds(max_comparisons=0)],
    ids=["compared", "looked_up"],
)
def test_matches_brute_force(spark, seeds):
    rng = random.Random(0)
    items = list(
        enumerate(
            random_words(rng, size, 50) for size in (6, 7, 10, 12, 13, 14, 25, 40)
        )
    )
    rows = []
    for doc_id in range(200):
        item = rng.choice(items)[1]
        noisy_copy = [
            word if rng.random() < 0.87 else "other"
            for word in item[rng.choice([0, 0, 0, 2]) :]
        ]
        words = (
            random_words(rng, rng.choice([0, 3, 20]), 50)
            + noisy_copy
            + random_words(rng, rng.choice([0, 9]), 50)
        )
        reformatted = (
            rng.choice([word, word.upper()]) + rng.choice([" ", ", ", "\n"])
            for word in words
        )
        rows.append((doc_id, "".join(reformatted)))
    benchmark_df = make_benchmark(
        spark, [(item_id, " ".join(item)) for item_id, item in items]
    )
    result = mark_contamination(documents(spark, rows), benchmark_df, seeds).collect()
    assert preserves_extra_columns(result) and len(result) == len(rows)
    assert 50 < sum(row.contaminated for row in result) < 150
    for row in result:
        assert (
            row.contaminated,
            row.n_overlap_tokens,
            row.item_ids,
        ) == brute_force_contamination(row.text, items)


def test_common_phrase_is_flagged_only_with_matching_context(spark):
    rng = random.Random(2)
    phrase = "which of the following is the best answer to".split()
    items = [
        (
            item_id,
            random_words(rng, item_id % 3)
            + phrase
            + random_words(rng, item_id % 5 + 1),
        )
        for item_id in range(150)
    ]
    texts = [random_words(rng, 4) + phrase + random_words(rng, 4) for _ in range(20)]
    texts += [
        [word if rng.random() < 0.9 else "other" for word in item]
        + random_words(rng, 2)
        for _, item in items
    ]
    benchmark_df = make_benchmark(
        spark, [(item_id, " ".join(item)) for item_id, item in items]
    )
    result = mark_contamination(
        documents(spark, enumerate(map(" ".join, texts))), benchmark_df
    ).collect()
    assert 50 < sum(row.contaminated for row in result) < 150
    for row in result:
        assert (
            row.contaminated,
            row.n_overlap_tokens,
            row.item_ids,
        ) == brute_force_contamination(row.text, items)


def test_shared_instruction_is_attributed_to_single_item(spark):
    rng = random.Random(3)
    instruction = random_words(rng, 15)
    benchmark_df = make_benchmark(
        spark,
        [
            (item_id, " ".join([*instruction, f"question{item_id}"]))
            for item_id in range(2000)
        ],
    )
    docs = documents(
        spark,
        [
            (doc_id, " ".join([*instruction[3:], *random_words(rng, 5)]))
            for doc_id in range(2000)
        ],
    )
    counts_df = (
        mark_contamination(docs, benchmark_df)
        .groupBy("n_overlap_tokens", "item_ids")
        .count()
    )
    assert to_sorted_tuples(counts_df.collect()) == [(13, [0], 2000)]


@pytest.mark.parametrize(
    "seeds",
    [SpacedSeeds(), SpacedSeeds(max_comparisons=0)],
    ids=["compared", "looked_up"],
)
def test_handles_nulls_duplicates_and_long_texts(spark, seeds):
    rng = random.Random(1)
    item, null_id_item, long_text = (
        " ".join(random_words(rng, size)) for size in (20, 15, 200_000)
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "harmless"),
        (3, long_text),
        (4, "twice"),
        (4, "twice"),
    ]
    contaminated_rows = [
        (None, item),
        (4, item),
        (5, item),
        (5, item),
        (6, f"{long_text} {item}"),
        (7, null_id_item),
    ]
    benchmark_df = make_benchmark(
        spark, [(1, item), (1, item), (2, None), (3, ""), (None, null_id_item)]
    )
    docs = documents(spark, clean_rows + contaminated_rows)
    clean_df = drop_contaminated(docs, benchmark_df, seeds)
    assert clean_df.columns == docs.columns
    assert to_sorted_tuples(row[:2] for row in clean_df.collect()) == to_sorted_tuples(
        clean_rows
    )


def test_empty_tables(spark):
    rows = [(1, "one two three four five six seven eight")]
    assert (
        drop_contaminated(documents(spark, []), make_benchmark(spark, rows)).count()
        == 0
    )
    assert (
        drop_contaminated(documents(spark, rows), make_benchmark(spark, [])).count()
        == 1
    )


def test_rejects_masks_that_can_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("######",))
