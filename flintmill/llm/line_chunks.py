"""Deduplicate blocks of lines across a corpus, such as footers, licences and quoted messages.

Uses content-defined chunking: texts are split at the local minima of a rolling hash over their line hashes. A boundary
depends on the few surrounding lines rather than their position, so a repeated block is chunked the same way wherever
it appears, and only its first and last chunks can differ. Chunks are then grouped by their exact bytes: hashes
determine boundaries and comparison candidates, but a hash collision never causes a removal.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    least,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from flintmill.functions.columns import let
from flintmill.llm.corpus import (
    KEY_COLUMNS,
    Corpus,
    add_result_columns,
    materialize,
    make_unique_column_name,
)

# Single lines are too likely to repeat by chance.
_MIN_NON_BLANK_LINES = 2


@dataclass(frozen=True)
class LineChunker:
    """Splits after each line whose rolling hash over ``window`` lines is the minimum within ``radius`` lines either side.

    When minima tie, as in a run of identical non-blank lines, it splits after the first and then every ``radius + 1``
    lines. A chunk has more than ``radius`` lines, unless the whole text is shorter, and ``2 * radius + 1`` on average.
    """

    window: int = 2
    radius: int = 1

    def __post_init__(self) -> None:
        if not 1 <= self.window <= 64 or self.radius < 1:
            raise ValueError(
                "The window spans 1 to 64 lines, and the radius at least 1."
            )

    def chunks(self, text: Column) -> Column:
        """Split the text into an array of structs with ``first_line``, ``n_lines``, ``text`` and ``removable``.

        Joining the chunk texts with newlines reproduces the input.
        """

        def build_chunk(lines: Column, start: Column, stop: Column) -> Column:
            return let(
                transform(sequence(start, stop - 1), lambda i: lines[i]),
                lambda chunk_lines: struct(
                    start.alias("first_line"),
                    (stop - start).alias("n_lines"),
                    array_join(chunk_lines, "\n").alias("text"),
                    (
                        size(F.filter(chunk_lines, _is_non_blank))
                        >= _MIN_NON_BLANK_LINES
                    ).alias("removable"),
                ),
            )

        def split_at(lines: Column, boundaries: Column) -> Column:
            starts = array_prepend(boundaries, 0)
            stops = array_append(boundaries, size(lines))
            return zip_with(
                starts, stops, lambda start, stop: build_chunk(lines, start, stop)
            )

        return let(
            split(text, "\n", -1),
            lambda lines: let(
                self._cuts(lines), lambda boundaries: split_at(lines, boundaries)
            ),
        )

    def _cuts(self, lines: Column) -> Column:
        """Return the chunk boundaries: the starting line index of every chunk except the first."""
        offsets = [offset for offset in range(-self.radius, self.radius + 1) if offset]

        def find_boundaries(hashes: Column) -> Column:
            def get_boundary(value: Column, line: Column) -> Column:
                neighbor_min = least(
                    *(get(hashes, line + offset) for offset in offsets)
                )
                is_local_min = (value < neighbor_min) | (
                    (value == neighbor_min) & _is_non_blank(lines[line])
                )
                return when(
                    (line >= self.radius)
                    & (line + self.radius + 1 < size(hashes))
                    & is_local_min,
                    line + 1,
                )

            return array_compact(transform(hashes, get_boundary))

        rolling_hashes = let(
            transform(lines, lambda line: xxhash64(line)), self._rolled
        )
        return let(let(rolling_hashes, find_boundaries), self._spaced)

    def _spaced(self, boundaries: Column) -> Column:
        """Replace each run of boundaries at most ``radius`` lines apart with evenly spaced boundaries."""
        run_starts = F.filter(
            boundaries,
            lambda boundary, i: coalesce(
                boundary - get(boundaries, i - 1) > self.radius, lit(True)
            ),
        )
        run_ends = F.filter(
            boundaries,
            lambda boundary, i: coalesce(
                get(boundaries, i + 1) - boundary > self.radius, lit(True)
            ),
        )
        return flatten(
            zip_with(
                run_starts,
                run_ends,
                lambda start, end: sequence(start, end, lit(self.radius + 1)),
            )
        )

    def _rolled(self, hashes: Column) -> Column:
        """Compute a cyclic polynomial rolling hash, rotating each line hash by its distance from the end of the window."""

        def hash_window(value: Column, line: Column) -> Column:
            for distance in range(1, self.window):
                previous_hash = coalesce(get(hashes, line - distance), lit(0))
                rotated = shiftleft(previous_hash, distance).bitwiseOR(
                    shiftrightunsigned(previous_hash, 64 - distance)
                )
                value = value.bitwiseXOR(rotated)
            return value

        return transform(hashes, hash_window)


def remove_repeated_chunks(
    docs: DataFrame,
    chunker: LineChunker = LineChunker(),
    keep_first: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every chunk of two or more non-blank lines that is an exact duplicate of another chunk.

    With ``keep_first``, the first occurrence in the document with the lowest id is kept; null ids sort last.
    Adds the columns ``n_lines``, ``n_chunks``, ``removed_chunks`` (zero-based ``first_line`` and ``n_lines``)
    and ``kept_text``, which holds the remaining lines unchanged.

    A null or empty text counts as one blank line and gives an empty ``kept_text``. Rows with the same id and text
    rank equally, so they keep the same chunks. Empty input gives empty output.
    """
    corpus = Corpus(docs, id_column, text_column)
    chunks = corpus.keyed(text=corpus.text).select(
        *KEY_COLUMNS, posexplode(chunker.chunks(col("text")))
    )
    occurrences = chunks.where("col.removable").select(
        struct(*KEY_COLUMNS, "pos").alias("place"), "col.text"
    )
    # Chunks are sorted by hash first, so bytes are compared only when hashes are equal.
    chunk_stats = occurrences.groupBy(xxhash64("text"), "text").agg(
        F.min("place").alias("first"), count("*").alias("n")
    )
    retained = (chunk_stats if keep_first else chunk_stats.where(col("n") == 1)).select(
        "first.*"
    )
    retained_by_doc = materialize(
        retained.groupBy(*KEY_COLUMNS).agg(collect_list("pos").alias("numbers"))
    ).rows

    retained_column = make_unique_column_name(docs, "staying")

    def build_result_columns(doc_chunks: Column) -> dict[str, Column]:
        chunk_idx = sequence(lit(0), size(doc_chunks) - 1)
        removed_idx = array_except(
            F.filter(chunk_idx, lambda i: doc_chunks[i]["removable"]), retained_column
        )
        retained_texts = transform(
            array_except(chunk_idx, removed_idx), lambda i: doc_chunks[i]["text"]
        )
        return {
            "n_lines": aggregate(
                doc_chunks, lit(0), lambda acc, chunk: acc + chunk["n_lines"]
            ),
            "n_chunks": size(doc_chunks),
            "removed_chunks": transform(
                removed_idx, lambda i: doc_chunks[i].dropFields("text", "removable")
            ),
            "kept_text": array_join(retained_texts, "\n"),
        }

    joined = corpus.join(
        retained_by_doc,
        lambda row: {retained_column: coalesce(row["numbers"], array())},
    )
    return add_result_columns(
        joined, chunker.chunks(corpus.text), build_result_columns
    ).drop(retained_column)


def _is_non_blank(line: Column) -> Column:
    return btrim(line, lit(" \t\r")) != ""
