"""Test content-defined chunking and that deduplication removes only byte-identical chunks."""

from collections import Counter
from functools import reduce
from itertools import pairwise
from operator import xor

import pytest
import xxhash

from flintmill.llm import queries
from flintmill.llm.line_chunks import LineChunker, remove_repeated_chunks
from tests.llm.support import collect_by_id, make_corpus, prose
from tests.support import read_rows


def make_lines(start_seed, count):
    return [prose(seed, 6) for seed in range(start_seed, start_seed + count)]


def reference_chunks(text, window=2, radius=1):
    lines = (text or "").split("\n")
    hashes = [xxhash.xxh64_intdigest(line.encode(), seed=42) for line in lines]
    rolling_hashes = []
    for i in range(len(lines)):
        rotated = [
            hashes[i - lag] << lag | hashes[i - lag] >> 64 - lag
            for lag in range(min(window, i + 1))
        ]
        rolling_hashes.append((reduce(xor, rotated) + 2**63) % 2**64)
    minima_runs = []
    for i in range(radius, len(lines) - radius - 1):
        neighbor_min = min(
            rolling_hashes[i - radius : i] + rolling_hashes[i + 1 : i + radius + 1]
        )
        if rolling_hashes[i] < neighbor_min or (
            rolling_hashes[i] == neighbor_min and lines[i].strip(" \t\r")
        ):
            if not minima_runs or i - minima_runs[-1][-1] > radius:
                minima_runs.append([])
            minima_runs[-1].append(i)
    boundaries = [
        i + 1 for run in minima_runs for i in range(run[0], run[-1] + 1, radius + 1)
    ]
    return [
        tuple(lines[start:stop])
        for start, stop in pairwise([0, *boundaries, len(lines)])
    ]


def reference_deduplicate_chunks(texts, keep_first=True, **chunking):
    chunks_by_doc = [reference_chunks(text, **chunking) for text in texts]
    counts = Counter(chunk for chunks in chunks_by_doc for chunk in chunks)
    seen = set()
    for chunks in chunks_by_doc:
        retained_lines = []
        for chunk in chunks:
            is_duplicate = chunk in seen if keep_first else counts[chunk] > 1
            retained_lines += (
                chunk
                if not is_duplicate
                or sum(bool(line.strip(" \t\r")) for line in chunk) < 2
                else []
            )
            seen.add(chunk)
        yield "\n".join(retained_lines)


@pytest.mark.parametrize(
    "keep_first, chunking", [(True, {}), (False, {"window": 3, "radius": 2})]
)
def test_deduplication_matches_reference(
    spark, large_table_plans, keep_first, chunking
):
    block = make_lines(0, 30)
    texts = [
        "\n".join(make_lines(100 * n, n) + block + make_lines(100 * n + 50, 3))
        for n in range(1, 9)
    ]
    texts += [
        texts[0],
        "\n".join(block * 300),
        "\r\n".join(block),
        "one line",
        "one line",
        "a\n\n",
        "a\n\n",
        "",
        None,
    ]
    deduplicated_df = remove_repeated_chunks(
        make_corpus(spark, texts), LineChunker(**chunking), keep_first
    )
    assert collect_by_id(deduplicated_df, "kept_text") == list(
        reference_deduplicate_chunks(texts, keep_first, **chunking)
    )


def test_removes_shifted_block_interior_and_entire_exact_duplicates(spark):
    block = make_lines(0, 60)
    unique_prefix = make_lines(100, 7)
    duplicate_texts = [
        "\n".join(make_lines(200 + 10 * count, count)) for count in range(2, 10)
    ] * 2
    first_text, shifted_text, *other_texts = collect_by_id(
        remove_repeated_chunks(
            make_corpus(
                spark,
                ["\n".join(block), "\n".join(unique_prefix + block), *duplicate_texts],
            )
        ),
        "kept_text",
    )
    assert first_text.split("\n") == block
    assert (
        shifted_text.split("\n")[:7] == unique_prefix
        and len(shifted_text.split("\n")) < 7 + 8
    )
    assert other_texts == duplicate_texts[:8] + [""] * 8


@pytest.mark.parametrize("chunking", [{}, {"window": 3, "radius": 2}])
def test_collapses_identical_line_runs_to_bounded_length(spark, chunking):
    run_lengths = {prose(length, 6): length for length in (30, 181, 5000)}
    texts = [
        "\n".join(
            make_lines(length + 1, 3) + [line] * length + make_lines(length + 5, 3)
        )
        for line, length in run_lengths.items()
    ]
    deduplicated_texts = collect_by_id(
        remove_repeated_chunks(make_corpus(spark, texts), LineChunker(**chunking)),
        "kept_text",
    )
    for line, text, deduplicated_text in zip(run_lengths, texts, deduplicated_texts):
        assert deduplicated_text.count(line) <= 12 and set(
            deduplicated_text.split("\n")
        ) == set(text.split("\n"))
    assert deduplicated_texts == list(reference_deduplicate_chunks(texts, **chunking))


def test_query_returns_deduplicated_text_for_every_document(spark, sample_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    rows = collect_by_id(
        queries.line_chunk_dedup(spark, sample_dir),
        "text",
        "n_lines",
        "n_removed_lines",
    )
    assert [row[0] for row in rows] == list(reference_deduplicate_chunks(texts))
    assert all(
        max(n_lines - n_removed, 1) == text.count("\n") + 1
        for text, n_lines, n_removed in rows
    )
