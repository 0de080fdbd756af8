"""Fit the language model to a corpus and score texts by their probability.

A token's probability has three factors, each conditioned on the history by the maximum-entropy model: its class,
its cell (subclass) within the class, and the word within the cell. Each of the most frequent words has its own cell.
Other words are assigned to cells by suffix, and a hierarchical softmax under each such cell has one leaf per word
plus one for out-of-vocabulary words.

The vocabulary is a DataFrame of unbounded size. Only the most frequent words are broadcast; the counts and lower
softmax levels of all other words are sharded, and their occurrences are shuffled to the matching shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, isnull, lit, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from flintmill.llm.batches import HashIndex, Words, iter_text_batches
from flintmill.llm.corpus import KEY_COLUMNS, Corpus, materialize
from flintmill.llm.language_model.maxent import (
    FeatureTemplates,
    Pace,
    Predictor,
    aligned_copy,
)
from flintmill.llm.language_model.rare_words import (
    PACK_SCHEMA,
    SUM_COLUMNS,
    RareWords,
    pack_occurrences,
)
from flintmill.llm.language_model.tokens import (
    NUM_SUFFIXES,
    count_tokens,
    encode_suffixes,
    tokenize,
)
from flintmill.llm.language_model.training import TrainingSchedule, train_weights
from flintmill.llm.language_model.trees import NUM_CELLS, Lexicon

_SHORTLIST_SIZE = NUM_CELLS // 2
_SCORE_TERMS = ("texts", "tokens", *SUM_COLUMNS)
_SCORING_SCHEMA = pa.schema(
    [
        *zip(KEY_COLUMNS, (pa.int64(), pa.int32())),
        *((term, pa.float64()) for term in _SCORE_TERMS),
        *PACK_SCHEMA,
    ]
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``vocabulary`` has each training ``word`` and its ``count``; ``lexicon`` has the broadcast words."""

    vocabulary: DataFrame
    lexicon: Lexicon
    rare_words: RareWords
    train_tokens: int
    train_words: int
    predictor: Predictor
    weights: np.ndarray

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Add ``score``, the log10 probability of the whole text, and its per-token ``perplexity``.

        Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, a baseline from a unigram
        model with add-one smoothing. A null or blank text is scored as just the end token. Duplicate rows get the
        same scores, and empty input gives empty output.
        """
        corpus = Corpus(docs, id_column, text_column)
        sc = docs.sparkSession.sparkContext
        tables = sc.broadcast((self.weights, self.lexicon))
        log_total = math.log10(self.train_tokens + self.train_words + 1)

        def build_result_columns(sums: Column) -> dict[str, Column]:
            # Duplicate rows share a key and all contribute to its sums, so divide by the row count.
            n_tokens, n_known, log_counts, log_ratios = (
                sums[term] / sums["texts"] for term in ("tokens", *SUM_COLUMNS)
            )
            score = log_counts + log_ratios
            return {
                "n_tokens": n_tokens.cast("long"),
                "n_known": n_known.cast("long"),
                "base_score": log_counts - n_tokens * log_total,
                "score": score,
                "perplexity": F.pow(10, -score / n_tokens),
            }

        texts = corpus.keyed(text=corpus.text)
        first_pass = materialize(
            texts.mapInArrow(
                partial(_score_batches, self.predictor, tables),
                from_arrow_schema(_SCORING_SCHEMA),
            )
        ).rows
        rare_sums = self.rare_words.sums(
            first_pass.where(isnotnull("shard")).select(*PACK_SCHEMA.names), tables
        )
        partial_sums = (
            first_pass.where(isnull("shard"))
            .drop(*PACK_SCHEMA.names)
            .unionByName(rare_sums, allowMissingColumns=True)
        )
        totals = partial_sums.groupBy(*KEY_COLUMNS).agg(
            *(F.sum(term).alias(term) for term in _SCORE_TERMS)
        )
        return corpus.join(materialize(totals).rows, build_result_columns)


def fit_language_model(
    docs: DataFrame,
    learn_from: Column | None = None,
    features: FeatureTemplates = FeatureTemplates(),
    schedule: TrainingSchedule = TrainingSchedule(),
    broadcast_words: int = 1 << 18,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LanguageModel:
    """Train on every token of the rows matching ``learn_from`` (all rows by default).

    Null texts are treated as empty, duplicate rows are each counted, and empty input gives an empty vocabulary.
    ``broadcast_words`` caps the number of broadcast words; the rest are counted and predicted in shards.
    The weights vary slightly with that limit and with how the texts are partitioned.
    """
    corpus = Corpus(docs, id_column, text_column)
    texts = corpus.keyed(
        text=corpus.text,
        learn=lit(True) if learn_from is None else learn_from.eqNullSafe(True),
    )
    texts = texts.where("learn").drop("learn")
    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "word binary, ending int, count long"
    )
    vocabulary = materialize(
        partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    ).rows
    train_tokens, train_words = (
        vocabulary.agg(F.sum("count"), count("*")).fillna(0).first()
    )

    predictor = _assign_cells(vocabulary, features)
    top_words = _get_top_words(vocabulary, broadcast_words)
    word_hashes, _, cells = predictor.events(Words.of(top_words["word"].to_pylist()))
    index = HashIndex.of(word_hashes)
    counts = top_words["count"].to_numpy()
    pace = Pace.of(schedule.rate, features, train_tokens)
    rare_words = RareWords.fit(
        texts, train_tokens - int(counts.sum()), predictor, index, pace
    )
    lexicon = Lexicon.of(index, cells, counts, predictor.masses, rare_words.masses)
    weights = train_weights(texts, train_tokens, predictor, lexicon, schedule)
    word_counts = vocabulary.select("word", "count")
    return LanguageModel(
        word_counts, lexicon, rare_words, train_tokens, train_words, predictor, weights
    )


def _get_top_words(words: DataFrame, limit: int, max_word_bytes: int = 64) -> pa.Table:
    """Return up to ``limit`` top words by descending count. Long words are skipped to bound the size in bytes too.

    The count threshold comes from a histogram, because sorting would send ``limit`` words from every task to one task.
    """
    short_words = words.where(octet_length("word") <= max_word_bytes)
    histogram = short_words.groupBy(col("count").alias("level")).count()
    cumulative = histogram.withColumn(
        "words", F.sum("count").over(Window.orderBy(desc("level")))
    )
    min_count = cumulative.where(col("words") <= limit).agg(F.min("level")).scalar()
    top_words = (
        short_words.where(col("count") >= min_count).select("word", "count").toArrow()
    )
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])


def _assign_cells(vocabulary: DataFrame, features: FeatureTemplates) -> Predictor:
    """Assign one cell per top word, then one per suffix by descending mass. Remaining suffixes share the last cell."""
    shortlist = _get_top_words(vocabulary, _SHORTLIST_SIZE)
    top_words = Words.of(shortlist["word"].to_pylist())
    top_masses = shortlist["count"].to_numpy() + 1
    by_suffix = (
        vocabulary.groupBy("ending")
        .agg(F.sum(col("count") + 1).alias("mass"))
        .toArrow()
    )
    suffix_masses = np.zeros(NUM_SUFFIXES, np.int64)
    suffix_masses[by_suffix["ending"].to_numpy()] = by_suffix["mass"].to_numpy()
    np.subtract.at(suffix_masses, encode_suffixes(top_words), top_masses)

    last_cell = min(NUM_CELLS - 1, len(top_masses) + np.count_nonzero(suffix_masses))
    suffix_cells = np.minimum(
        len(top_masses) + np.argsort(np.argsort(-suffix_masses, kind="stable")),
        last_cell,
    )
    masses = np.bincount(suffix_cells, suffix_masses, NUM_CELLS)
    masses[: len(top_masses)] = top_masses
    masses[len(top_masses) : last_cell + 1] += 1
    return Predictor(
        features,
        HashIndex.of(top_words.hashes()),
        suffix_cells.astype(np.int16),
        masses,
    )


def _score_batches(
    predictor: Predictor, tables: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield two row types in a single pass: per-text sums over tokens, and packed rare-word occurrences.

    For rare words, the sums do not yet include the counts or the softmax levels below the cells.
    """
    weights = aligned_copy(tables.value[0])
    lexicon = tables.value[1]
    log_counts = np.log10(np.append(lexicon.counts, 0) + 1)
    for batch in batches:
        for offset, texts in iter_text_batches(batch["text"]):
            tokens, keys = tokenize(texts), batch.select(KEY_COLUMNS).slice(
                offset, len(texts)
            )
            word_hashes, history_hashes, cells = predictor.events(tokens)
            leaves = lexicon.frequent.find(word_hashes)
            log_ratios = predictor.cell_ratios(weights, history_hashes, cells)
            log_ratios += predictor.leaf_ratios(
                weights, history_hashes, lexicon, leaves
            )
            terms = leaves >= 0, log_counts.take(leaves), log_ratios
            sums = (
                np.add.reduceat(term, tokens.bounds[:-1], dtype=float) for term in terms
            )
            columns = (
                *keys.columns,
                np.ones(len(texts)),
                tokens.counts.astype(float),
                *sums,
            )
            yield _pad_missing_columns(
                pa.record_batch(list(columns), [*KEY_COLUMNS, *_SCORE_TERMS])
            )

            rare_idx = np.flatnonzero(leaves < 0)
            occurrences = (
                keys.take(tokens.owners[rare_idx]),
                word_hashes[rare_idx],
                cells[rare_idx],
                history_hashes.take(rare_idx, axis=1),
            )
            yield _pad_missing_columns(
                pack_occurrences(predictor.features, lexicon.shards, *occurrences)
            )


def _pad_missing_columns(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Conform a batch to ``_SCORING_SCHEMA``, filling missing columns with nulls."""
    columns = dict(zip(batch.column_names, batch.columns))
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(len(batch), field.type))
            for field in _SCORING_SCHEMA
        ],
        schema=_SCORING_SCHEMA,
    )
