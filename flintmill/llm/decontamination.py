"""Detect benchmark contamination in a corpus by scanning each text with an Aho-Corasick automaton.

Benchmark items and documents are normalized the same way: ASCII letters are lowercased, and text is split on
non-alphanumeric ASCII characters. Each word n-gram of an item becomes a pattern in the automaton. Matches are
mapped back to character offsets in the original text so they can be highlighted or removed.
"""

import re
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, arrow_udf, col, explode, lit, size
from pyspark.sql.pandas.types import from_arrow_type

from flintmill.functions.columns import quoted
from flintmill.llm.batches import iter_text_batches
from flintmill.llm.corpus import materialize, text_of, make_unique_column_name

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    code if _WORD_PATTERN.match(chr(code)) else 0x20 for code in range(256)
).lower()

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("start", "stop", "first_word", "words")]
)
_MATCHES_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(_SPAN_TYPE)),
        ("item_ids", pa.list_(pa.string())),
    ]
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_columns: Sequence[str] = ("text",),
    max_pattern_bytes: int = 4 << 20,
) -> DataFrame:
    """Flag every document word covered by an n-gram of ``window`` words that also occurs in a benchmark item.

    Shorter items are matched in full, and items with no words match nothing. Each of ``item_text_columns``,
    such as a question and its answer, is matched independently. Adds the columns ``n_words``, ``n_hit``,
    ``contaminated``, ``hit_spans`` (maximal runs of matched words, with 0-based character offsets
    ``[start, stop)``) and ``item_ids`` (distinct non-null ids, as sorted strings).

    A row's result depends only on its text. Null or empty text has no words, an empty benchmark matches nothing,
    and an empty corpus produces an empty result.

    The automaton uses up to 50 bytes of worker memory per pattern byte. A benchmark that exceeds
    ``max_pattern_bytes`` is matched in multiple passes, with the same result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    item_texts = explode(array(*map(text_of, item_text_columns)))
    items = benchmark.select(
        col(quoted(item_id_column)).cast("string"), item_texts
    ).toLocalIterator()

    temp_column = make_unique_column_name(docs, "findings")
    matches = col(temp_column)
    scanned_df = docs.withColumn(
        temp_column, lit(None).cast(from_arrow_type(_MATCHES_TYPE))
    )
    for pass_idx, automaton in enumerate(
        _build_automata(items, window, max_pattern_bytes)
    ):
        previous_df = materialize(scanned_df).rows if pass_idx else scanned_df
        broadcast_automaton = docs.sparkSession.sparkContext.broadcast(automaton)
        scanned_df = previous_df.withColumn(
            temp_column, _scan(broadcast_automaton, text_of(text_column), matches)
        )

    return scanned_df.withColumns(
        {
            "n_words": matches["n_words"],
            "n_hit": aggregate(
                matches["spans"],
                lit(0).cast("long"),
                lambda acc, span: acc + span["words"],
            ),
            "contaminated": size(matches["spans"]) > 0,
            "hit_spans": matches["spans"],
            "item_ids": matches["item_ids"],
        }
    ).drop(temp_column)


def _build_automata(
    items: Iterable[tuple[str | None, str]], window: int, max_bytes: int
) -> Iterator[ahocorasick.Automaton]:
    """Yield size-limited automata that map each pattern to (pattern id, word count, ids of items containing it)."""
    automaton = ahocorasick.Automaton()
    pattern_bytes = 0
    for item_id, text in items:
        words = _split_normalized_words(text.encode())
        ngram_size = min(window, len(words))
        for start in range(len(words) - ngram_size + 1 if words else 0):
            if pattern_bytes >= max_bytes:
                automaton.make_automaton()
                yield automaton
                automaton = ahocorasick.Automaton()
                pattern_bytes = 0
            pattern = _spaced(words[start : start + ngram_size])
            if pattern not in automaton:
                automaton.add_word(pattern, (len(automaton), ngram_size, set()))
            automaton.get(pattern)[2].add(item_id)
            pattern_bytes += len(pattern)
    automaton.make_automaton()
    yield automaton


def _scan(automaton: Broadcast, text: Column, previous_result: Column) -> Column:
    @arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def match_benchmark(texts: pa.Array, previous_results: pa.Array) -> pa.Array:
        text_iter = (text for _, batch in iter_text_batches(texts) for text in batch)
        return pa.array(
            [
                _find_matches(automaton.value, *pair)
                for pair in zip(text_iter, previous_results.to_pylist())
            ],
            _MATCHES_TYPE,
        )

    # Mark the UDF nondeterministic so Spark does not inline it into a downstream filter and scan each text twice.
    return match_benchmark.asNondeterministic()(text, previous_result)


def _find_matches(
    automaton: ahocorasick.Automaton, text: bytes, previous_result: dict | None
) -> dict:
    """Match a text against one automaton and merge the matches with those from previous passes."""
    words = _split_normalized_words(text)
    normalized_text = _spaced(words)
    previous_result = previous_result or {
        "n_words": len(words),
        "spans": [],
        "item_ids": [],
    }
    matches = list(automaton.iter(normalized_text)) if len(automaton) else []
    if not matches:
        return previous_result

    space_offsets = np.flatnonzero(
        np.frombuffer(normalized_text.encode("latin-1"), np.uint8) == 0x20
    )
    is_matched = np.zeros(len(words), bool)
    for stop, (_, (_, ngram_size, _)) in zip(
        np.searchsorted(space_offsets, [end for end, _ in matches]).tolist(), matches
    ):
        is_matched[stop - ngram_size : stop] = True
    for span in previous_result["spans"]:
        is_matched[span["first_word"] : span["first_word"] + span["words"]] = True

    word_offsets = [
        word.span() for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))
    ]
    runs = (
        np.flatnonzero(np.diff(is_matched, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    spans = [
        {
            "start": word_offsets[start][0],
            "stop": word_offsets[stop - 1][1],
            "first_word": start,
            "words": stop - start,
        }
        for start, stop in runs
    ]
    item_ids_by_pattern = {
        pattern_id: item_ids for _, (pattern_id, _, item_ids) in matches
    }
    item_ids = set(previous_result["item_ids"]).union(*item_ids_by_pattern.values()) - {
        None
    }
    return {"n_words": len(words), "spans": spans, "item_ids": sorted(item_ids)}


def _split_normalized_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _spaced(words: list[bytes]) -> str:
    """Join and pad words with spaces so only whole words match. Decodes as Latin-1 for one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "
