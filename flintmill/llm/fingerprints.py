"""Document fingerprints that ignore paragraph order and can be updated incrementally without the original text.

Each paragraph is hashed to a wide vector of 32-bit lanes, and a text's fingerprint is the sum of its paragraph
vectors modulo 2^32, as in the lattice hash of Bellare and Micciancio (1997). Addition is commutative and
invertible, so inserting a paragraph takes one addition and deleting it one subtraction. All operations are
column expressions that run in the JVM, and fingerprinting needs no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    bit_count,
    bitwise_not,
    coalesce,
    concat,
    conv,
    flatten,
    greatest,
    least,
    lit,
    log,
    lower,
    lpad,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    substring,
    transform,
    try_divide,
    when,
    zip_with,
)

from flintmill.functions.columns import ColumnOrName, as_column, let
from flintmill.functions.text import split_keeping_empty
from flintmill.llm.corpus import text_of

_MODULUS = 1 << 32
_LANE_DIGITS = 8
_LANES_PER_DIGEST = 16
# Each bucket level requires two more trailing zero bits in a lane, so it samples a quarter of the previous level.
_LEVEL_BITS = 2
_MAX_LEVELS = 16
# A level is saturated once more than this fraction of its buckets is hit.
_SATURATION_THRESHOLD = 7 / 8


@dataclass(frozen=True)
class MultisetHash:
    """Hashes the multiset of non-empty, ``separator``-delimited paragraphs in a text to an array of lanes.

    Every paragraph contributes to all leading lanes, which come from ``digests`` SHA-512 digests and determine
    equality. The rest form a similarity sketch of ``levels`` levels with ``buckets`` lanes each. The first level
    includes every paragraph, and each subsequent level samples a quarter of the previous one. A paragraph updates
    one bucket in each level that samples it. The defaults support a billion paragraphs, as many as fit in a
    string. Null or empty text has no paragraphs, so all its lanes are 0.
    """

    digests: int = 2
    buckets: int = 64
    separator: str = "\n"
    levels: int = 12

    def __post_init__(self) -> None:
        if min(self.digests, self.buckets) < 1 or not self.separator:
            raise ValueError(
                "A fingerprint needs at least one digest, one bucket and a separator."
            )
        if not 1 <= self.levels <= _MAX_LEVELS:
            raise ValueError(f"A fingerprint has 1 to {_MAX_LEVELS} levels of buckets.")

    @property
    def lanes(self) -> int:
        return self.digests * _LANES_PER_DIGEST + self.levels * self.buckets

    def of(self, text: ColumnOrName) -> Column:
        """Compute the fingerprint of a text."""
        paragraphs = array_remove(
            split_keeping_empty(coalesce(text, lit("")), self.separator), ""
        )
        return aggregate(
            paragraphs,
            _zero_array(0),
            lambda acc, paragraph: zip_with(
                acc, self._vector(paragraph), _null_safe_add
            ),
            lambda acc: concat(
                transform(acc, lambda lane: lane % _MODULUS),
                _zero_array(self.lanes - size(acc)),
            ),
        )

    def insert(self, fingerprint: ColumnOrName, paragraphs: ColumnOrName) -> Column:
        """Return the fingerprint after inserting the given text's paragraphs at any position."""
        return zip_with(
            fingerprint,
            self.of(paragraphs),
            lambda lane, term: pmod(lane + term, _MODULUS),
        )

    def delete(self, fingerprint: ColumnOrName, paragraphs: ColumnOrName) -> Column:
        """Return the fingerprint after removing one occurrence of each paragraph in the given text."""
        return zip_with(
            fingerprint,
            self.of(paragraphs),
            lambda lane, term: pmod(lane - term, _MODULUS),
        )

    def total(self, fingerprint: ColumnOrName) -> Column:
        """Aggregate the fingerprints of a group of documents, such as a shard or a release, into one."""
        sums = [
            F.sum(as_column(fingerprint)[lane].cast("decimal(20, 0)"))
            for lane in range(self.lanes)
        ]
        return array(
            *(coalesce((lane % _MODULUS).cast("long"), lit(0)) for lane in sums)
        )

    def likeness(self, fingerprint: ColumnOrName, other: ColumnOrName) -> Column:
        """Estimate paragraph-level Jaccard similarity: 1 if the paragraphs are identical, 0 if none are shared.

        Differing buckets estimate the number of changed paragraphs, and non-empty buckets the size of the union.
        Each estimate uses its densest unsaturated level, so the error does not grow with text length.
        A paragraph that occurs in both texts with different counts is treated as changed.
        """

        def estimate_jaccard(pair: Column) -> Column:
            diff_size = self._paragraphs(
                pair, lambda lane, other_lane: lane != other_lane
            )
            union_size = self._paragraphs(
                pair, lambda lane, other_lane: (lane != 0) | (other_lane != 0)
            )
            return greatest(
                1 - coalesce(try_divide(diff_size, union_size), lit(0.0)), lit(0.0)
            )

        return let(array(fingerprint, other), estimate_jaccard)

    def _paragraphs(
        self, pair: Column, is_hit: Callable[[Column, Column], Column]
    ) -> Column:
        """Estimate paragraphs per bucket by linear counting over the buckets of ``pair`` that satisfy ``is_hit``."""

        def estimate_at_level(level: Column) -> Column:
            start = self.digests * _LANES_PER_DIGEST + level * self.buckets + 1
            left, right = (
                F.slice(pair[side], start, self.buckets) for side in range(2)
            )
            return let(
                size(array_remove(zip_with(left, right, is_hit), False)),
                lambda num_hits: when(
                    (num_hits <= _SATURATION_THRESHOLD * self.buckets)
                    | (level == self.levels - 1),
                    log(self.buckets / greatest(self.buckets - num_hits, lit(0.5)))
                    * F.pow(2, level * _LEVEL_BITS),
                ),
            )

        levels = sequence(lit(0), lit(self.levels - 1))
        return aggregate(
            levels,
            lit(None).cast("double"),
            lambda acc, level: coalesce(acc, estimate_at_level(level)),
        )

    def _vector(self, paragraph: Column) -> Column:
        """Return a paragraph's lanes up to the last level that samples it, omitting the all-zero levels after that."""

        def append_buckets(digest_lanes: Column) -> Column:
            bucket = (digest_lanes[0] % self.buckets).cast("int")
            # An odd value takes 2^32 additions to wrap to 0, so duplicate paragraphs never zero out a bucket.
            level_lanes = concat(
                _zero_array(bucket),
                array(digest_lanes[1].bitwiseOR(1)),
                _zero_array(self.buckets - 1 - bucket),
            )
            trailing_zeros = bit_count(
                (digest_lanes[2] - 1).bitwiseAND(bitwise_not(digest_lanes[2]))
            )
            num_levels = least(
                (trailing_zeros / _LEVEL_BITS).cast("int") + 1, lit(self.levels)
            )
            return concat(digest_lanes, flatten(array_repeat(level_lanes, num_levels)))

        digests = [
            sha2(concat(lit(f"{salt}:"), paragraph), 512)
            for salt in range(self.digests)
        ]
        return let(concat(*map(from_hex, digests)), append_buckets)


def fingerprint_documents(
    docs: DataFrame,
    hasher: MultisetHash = MultisetHash(),
    text_column: str = "text",
    output_column: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of each full text as ``output_column``, overwriting any column of that name.

    The fingerprint depends only on the text, so duplicate texts get the same value regardless of other columns.
    Null and empty texts get all zeros, and empty input produces an empty result.
    """
    return docs.withColumn(output_column, hasher.of(text_of(text_column)))


def to_hex(fingerprint: ColumnOrName) -> Column:
    """Encode a fingerprint as a lowercase hex string with eight digits per lane."""

    def format_lane(lane: Column) -> Column:
        return when(lane == 0, "0" * _LANE_DIGITS).otherwise(
            lower(lpad(F.hex(lane), _LANE_DIGITS, "0"))
        )

    return array_join(transform(fingerprint, format_lane), "")


def from_hex(digits: ColumnOrName) -> Column:
    """Decode a hex-encoded fingerprint into an array of lanes."""

    def parse_lanes(hex_bytes: Column) -> Column:
        starts = sequence(lit(1), octet_length(hex_bytes), lit(_LANE_DIGITS))
        lane_digits = transform(
            starts,
            lambda start: substring(hex_bytes, start, _LANE_DIGITS).cast("string"),
        )
        return transform(lane_digits, lambda lane: conv(lane, 16, 10).cast("long"))

    return let(as_column(digits).cast("binary"), parse_lanes)


def _null_safe_add(lane: Column, term: Column) -> Column:
    return coalesce(lane + term, lane, term)


def _zero_array(length: Column | int) -> Column:
    return array_repeat(lit(0).cast("long"), length)
