import random

import pytest

from tests.llm.corpora import (
    documents,
    apply_random_edits,
    keeps_clashing_columns,
    records,
    with_clashing_columns,
    words,
)
from wardcast.llm.line_dedup import LineDedupConfig, dedupe_lines


def make_corpus() -> list[tuple]:
    """Generate near-threshold lines of rare and common words, with one large boilerplate group."""
    rng = random.Random(3)
    base_lines = [
        words(rng, rng.randint(3, 30), rng.choice([12, 300])) for _ in range(60)
    ]
    boilerplate = words(rng, 20)
    long_line = words(rng, 30_000, 10**6)

    def make_line() -> str:
        base_line = boilerplate if rng.random() < 0.3 else rng.choice(base_lines)
        sampled_words = rng.sample(base_line, len(base_line) - rng.randint(0, 2))
        return " ".join(sampled_words + words(rng, rng.randint(0, 3), 40))

    return [
        (1, "a b c d\n\nd c b a a\n \t\na b c d e\na b c d e f\nA B C D\na b c"),
        (2, None),
        (3, ""),
        (4, "only once\nonly once"),
        (4, "only once\nonly once"),
        (5, " ".join(long_line)),
        (6, " ".join(apply_random_edits(rng, long_line, 500)) + "\n"),
        (None, "a\tb c d\r\nnew line"),
        *((100 - n, "\n".join(make_line() for _ in range(8))) for n in range(90)),
    ]


def removed_by_brute_force(rows: list[tuple], threshold: float) -> dict:
    seen_word_sets, removed = [], {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        removed[doc_id] = []
        for index, line in enumerate((text or "").split("\n")):
            if word_set := set(line.split()):
                overlaps = (
                    (len(word_set & other), len(word_set) + len(other))
                    for other in seen_word_sets
                )
                if any(
                    n_shared / (n_total - n_shared) >= threshold
                    for n_shared, n_total in overlaps
                ):
                    removed[doc_id].append(index)
                seen_word_sets.append(word_set)
    return removed


@pytest.mark.parametrize(
    "rules", [LineDedupConfig(), LineDedupConfig(0.7, rarity_slots=64, tile_rows=8)]
)
def test_removed_lines_match_brute_force(spark, rules):
    rows = make_corpus()
    expected = removed_by_brute_force(rows, rules.threshold)
    texts = dict(rows)
    result = records(dedupe_lines(with_clashing_columns(documents(spark, rows)), rules))
    assert len(result) == len(rows) and keeps_clashing_columns(result)
    for row in result:
        text, removed = texts[row["doc_id"]], expected[row["doc_id"]]
        lines = text.split("\n") if text else []
        expected_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        assert (row["removed_lines"], row["n_lines"]) == (removed, len(lines))
        assert row["text"] == (text and expected_text)


def test_brute_force_matches_at_threshold_and_against_removed_lines():
    assert removed_by_brute_force(make_corpus()[:1], 0.8) == {1: [2, 4, 5]}


def test_empty_input_returns_no_rows(spark):
    assert dedupe_lines(documents(spark, [])).collect() == []
