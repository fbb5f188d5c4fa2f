"""Test line deduplication against a brute-force reference that tracks every window."""

import random

from tests.llm.corpora import documents, preserves_extra_columns, to_sorted_tuples
from tickloom.llm.lines import drop_repeated_lines, remove_repeated_lines


def brute_force_line_dedup(rows):
    seen = set()
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        removed = set()
        for window in zip(nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]):
            key = tuple(lines[i].strip() for i in window)
            if key in seen:
                removed.update(range(window[0], window[2] + 1))
            seen.add(key)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed)


def test_matches_brute_force(spark):
    rng = random.Random(0)
    lines = ["", " \t", "a", " a\r", "b", "ab", "é", "c d", "e", "f", "g"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(14))))
        for doc_id in rng.sample(range(-9, 900), 300)
    ]
    result = remove_repeated_lines(documents(spark, rows)).collect()
    assert preserves_extra_columns(result)
    assert to_sorted_tuples(
        (row.doc_id, row.text, row.n_lines_removed) for row in result
    ) == to_sorted_tuples(brute_force_line_dedup(rows))


def test_overlapping_windows_merge_into_one_span(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\n\nc\nd\ny")]
    [row] = remove_repeated_lines(documents(spark, rows)).filter("doc_id = 2").collect()
    assert (row.text, [tuple(span) for span in row.removed_spans]) == ("x\ny", [(1, 6)])


def test_drops_only_fully_duplicated_documents(spark):
    three_lines = "a\nb\nc"
    long_text = "\n".join(map(str, range(100_000)))
    unchanged_rows = [
        (1, three_lines),
        (1, three_lines),
        (None, three_lines),
        (3, None),
        (4, ""),
        (5, long_text),
    ]
    rows = [
        *unchanged_rows,
        (2, f"{three_lines}\n "),
        (6, f"new\n{long_text}"),
        (7, "same\n" * 50_000),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert to_sorted_tuples(
        row[:2] for row in deduped_df.collect()
    ) == to_sorted_tuples([*unchanged_rows, (6, "new"), (7, "same\n")])


def test_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
