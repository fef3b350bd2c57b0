"""Test the suffix array and line deduplication against brute-force references."""

import random
from collections import Counter, defaultdict
from os.path import commonprefix

import pytest

from meadowgrid.llm import suffix_array
from meadowgrid.llm.line_dedup import dedup_lines
from meadowgrid.llm.queries import deduplicated_lines
from meadowgrid.llm.rows import DOCUMENT_KEY_TYPE
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import TEXTS_SCHEMA, make_df, with_clashing_columns


def longest_earlier_matches(sequences: dict[int, list]) -> list[tuple]:
    seen, matches = defaultdict(list), []
    for doc_id, sequence in sorted(sequences.items()):
        for pos, symbol in enumerate(sequence):
            if seen[symbol]:
                matches.append(
                    (
                        doc_id,
                        pos,
                        max(
                            len(commonprefix([sequence[pos:], suffix]))
                            for suffix in seen[symbol]
                        ),
                    )
                )
            seen[symbol].append(sequence[pos:])
    return matches


def reference_line_dedup(
    texts: dict[int, str], min_lines: int, min_chars: int
) -> list[tuple]:
    lines_by_doc = {doc_id: text.split("\n") for doc_id, text in texts.items()}
    nonblank_indices = {
        doc_id: [i for i, line in enumerate(lines) if line.strip()]
        for doc_id, lines in lines_by_doc.items()
    }
    sequences = {
        doc_id: [lines_by_doc[doc_id][i] for i in indices]
        for doc_id, indices in nonblank_indices.items()
    }
    removed = defaultdict(set)
    for doc_id, pos, length in longest_earlier_matches(sequences):
        if (
            length >= min_lines
            and len("".join(sequences[doc_id][pos : pos + length])) >= min_chars
        ):
            removed[doc_id].update(
                range(
                    nonblank_indices[doc_id][pos],
                    nonblank_indices[doc_id][pos + length - 1] + 1,
                )
            )
    return [
        (
            doc_id,
            "\n".join(line for i, line in enumerate(lines) if i not in removed[doc_id]),
            len(removed[doc_id]),
        )
        for doc_id, lines in sorted(lines_by_doc.items())
    ]


def make_overlapping_sequences(rng: random.Random) -> dict[int, list[int]]:
    """Generate sequences over a small alphabet, with unique symbols, periodic runs, duplicates and partial overlaps."""
    sequences = [[], [0] * 21, [0, 1] * 9, [2]]
    for i in range(50):
        base = rng.choice(sequences)
        new_symbols = rng.choices([0, 0, 0, 1, 1, 2, 100 + i], k=rng.choice([0, 1, 6]))
        sequences.append(
            rng.choice(
                [base, new_symbols + base, base[rng.randrange(4) :] + new_symbols]
            )
        )
    return dict(zip(rng.sample(range(-30, 99), len(sequences)), sequences))


def test_suffix_ranks_and_matches_are_exact_with_skew_and_multilevel_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_array, "CROWD", 12)
    monkeypatch.setattr(suffix_array, "FAN_IN", 7)
    sequences = make_overlapping_sequences(random.Random(3))
    rows = [
        ((False, doc_id, 0), [(symbol << 51, 0) for symbol in sequence])
        for doc_id, sequence in sequences.items()
    ]
    sequences_df = make_df(
        spark,
        f"doc {DOCUMENT_KEY_TYPE}, symbols array<struct<high: bigint, low: bigint>>",
        rows,
    )
    ranked = suffix_array.sort_suffixes(sequences_df)

    counts = Counter(symbol for sequence in sequences.values() for symbol in sequence)
    suffixes = {}
    for doc_id, sequence in sequences.items():
        for pos in reversed(range(len(sequence))):
            if counts[sequence[pos]] > 1:
                suffixes[doc_id, pos] = [
                    sequence[pos],
                    *suffixes.get((doc_id, pos + 1), []),
                ]
    sorted_suffixes = sorted(suffixes.values())
    expected = [
        (*key, sorted_suffixes.index(suffix), sorted_suffixes.count(suffix))
        for key, suffix in sorted(suffixes.items())
    ]
    assert (
        collect_sorted_rows(ranked.select("doc.doc_id", "place", "rank", "peers"))
        == expected
    )

    monkeypatch.setattr(suffix_array, "sort_suffixes", lambda _: ranked)
    matches = suffix_array.find_longest_previous_matches(sequences_df)
    assert collect_sorted_rows(
        matches.select("doc.doc_id", "place", "length")
    ) == longest_earlier_matches(sequences)


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 0), (3, 0), (1, 17)])
def test_removes_only_later_duplicates_meeting_length_thresholds(
    spark, side_by_side, min_lines, min_chars
):
    def run_dedup(min_lines, min_chars):
        rng = random.Random(min_lines + min_chars)
        texts = {
            doc_id: "".join(
                f"{symbol}" * (symbol % 3 * 3 + 1)
                + rng.choice(["\n"] * 5 + ["\n \r\n"])
                for symbol in sequence
            )
            for doc_id, sequence in make_overlapping_sequences(rng).items()
        }
        return texts, collect_sorted_rows(
            dedup_lines(
                make_df(spark, TEXTS_SCHEMA, texts.items()), min_lines, min_chars
            )
        )

    texts, result = side_by_side(run_dedup)
    assert result == reference_line_dedup(texts, min_lines, min_chars)


def test_keeps_short_boilerplate_line_only_in_first_document(spark):
    texts = {
        doc_id: f"opening {doc_id}\nRead more\nending {doc_id}" for doc_id in range(30)
    }
    deduped_rows = [
        (doc_id, f"opening {doc_id}\nending {doc_id}", 1) for doc_id in range(1, 30)
    ]
    assert collect_sorted_rows(
        dedup_lines(make_df(spark, TEXTS_SCHEMA, texts.items()))
    ) == [(0, texts[0], 0), *deduped_rows]


def test_dedup_lines_handles_edge_case_rows(spark):
    line = "a line that is long enough to be removed all on its own"
    huge_line = "x" * 1_000_000
    cases = [
        ((None, f"{line}\nlast"), "last", 1),
        ((1, None), None, 0),
        ((2, ""), "", 0),
        ((3, "\n \n"), "\n \n", 0),
        ((4, f"{line}\nshort"), f"{line}\nshort", 0),
        ((4, f"{line}\nshort"), f"{line}\nshort", 0),
        ((5, line), "", 1),
        ((5, f"short\n{line}"), "", 2),
        ((6, f"{huge_line}\n{huge_line}"), huge_line, 1),
    ]
    docs = with_clashing_columns(
        make_df(spark, TEXTS_SCHEMA, [row for row, _, _ in cases])
    )
    result = dedup_lines(docs)
    assert result.columns == docs.columns
    plan = (
        result.filter("removed_lines > 0")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("ArrowEvalPython") == 1
    expected = [(row[0], text, removed, "extra") for row, text, removed in cases]
    assert (
        collect_sorted_rows(result.select("doc_id", "text", "removed_lines", "runs"))
        == expected
    )
    assert collect_sorted_rows(dedup_lines(make_df(spark, TEXTS_SCHEMA, []))) == []


def test_deduplicated_lines_query_matches_brute_force(spark, tiny_dir, tiny_texts):
    result = collect_sorted_rows(deduplicated_lines(spark, tiny_dir))
    assert result == reference_line_dedup(tiny_texts, 1, 0) and any(
        removed for _, _, removed in result
    )
