"""Test that the language model has exact counts and normalized probabilities, and learns from context."""

import math
import pickle
import random
import tracemalloc
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from flintmill.llm import queries
from flintmill.llm.language_model import maxent, rare_words, training
from flintmill.llm.language_model.maxent import BRANCHING_FACTOR, FeatureTemplates, Pace
from flintmill.llm.language_model.model import fit_language_model
from flintmill.llm.language_model.tokens import END_TOKEN, tokenize
from flintmill.llm.language_model.trees import BATCH_TOKENS, Forest
from flintmill.sources.tables import create_local_dataframe
from tests.llm.support import collect_by_id, make_corpus, prose
from tests.support import assert_same_rows, get_physical_plan, read_rows

SMALL_TABLE = FeatureTemplates(table_bits=14)


def tokens_of(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


def reference_unigram_scores(texts, training_texts):
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    smoothed_total = counts.total() + len(counts) + 1
    for tokens in map(tokens_of, texts):
        base_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        yield len(tokens), sum(token in counts for token in tokens), base_score


def patterned(seed, shift=0):
    """Generate text where each 'close' has the number of the 'open' two tokens earlier, plus `shift` (mod 5)."""
    rng = random.Random(seed)
    numbers = rng.choices(range(5), k=60)
    return " ".join(
        f"open{n} {prose(rng.getrandbits(30), 1)} close{(n + shift) % 5}"
        for n in numbers
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_corpus(spark, map(patterned, range(300))), features=SMALL_TABLE
    )


def test_next_token_probabilities_sum_to_one(model):
    counts = dict(model.vocabulary.collect())
    predictor = model.predictor
    tokens = tokenize([b"open1 ba " + word for word in counts])
    ratios = 10 ** predictor.log_ratios(model.weights, tokens)[tokens.bounds[:-1] + 2]
    outside_shortlist = (
        predictor.shortlist.find(tokens.hashes()[tokens.bounds[:-1] + 2]) < 0
    )
    unseen_mass_by_suffix = {
        word[-2:]: ratio
        for word, ratio, is_outside in zip(counts, ratios, outside_shortlist)
        if is_outside
    }
    unknown_suffix_mass = (
        10 ** predictor.log_ratios(model.weights, tokenize([b"open1 ba ??"]))[2]
    )
    seen_mass = ratios @ (np.array(list(counts.values())) + 1)
    assert seen_mass + sum(
        unseen_mass_by_suffix.values()
    ) + unknown_suffix_mass == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("broadcast_words", [1 << 18, 10])
def test_context_distinguishes_rare_words_with_same_suffix(spark, broadcast_words):
    common_text = " ".join(f"common{number}" for number in range(600))
    docs = make_corpus(spark, [common_text] * 60 + ["sour lemon", "sweet melon"] * 50)
    fitted_model = fit_language_model(docs, broadcast_words=broadcast_words)
    scored_df = fitted_model.score(
        make_corpus(spark, ["sour lemon", "sour melon", "sweet melon", "sweet lemon"])
    )
    tokens = tokenize([text.encode() for text in collect_by_id(scored_df, "text")])
    scores = (
        collect_by_id(scored_df, "score")
        - fitted_model.predictor.log_ratios(fitted_model.weights, tokens)[2::3]
    )
    assert scores[0] > scores[1] + 0.5 and scores[2] > scores[3] + 0.5


@pytest.mark.parametrize("broadcast_words", [1 << 18, 10])
def test_word_probabilities_sum_to_one_across_full_hierarchy(
    spark, monkeypatch, broadcast_words
):
    monkeypatch.setattr(rare_words, "_GROUP_USES", 1000)
    texts = [f"{'ab'[number % 2]} {number % 2200}on" for number in range(3000)]
    fitted_model = fit_language_model(
        make_corpus(spark, texts), features=SMALL_TABLE, broadcast_words=broadcast_words
    )
    next_words = [
        "a",
        "b",
        *(f"{number}on" for number in range(2200)),
        "unseen-on",
        "??",
    ]
    phrases = ["a", *(f"a {word}" for word in next_words)]
    tokens = tokenize([phrase.encode() for phrase in phrases])
    log_ratios = fitted_model.predictor.log_ratios(fitted_model.weights, tokens)
    log_probs = (
        collect_by_id(fitted_model.score(make_corpus(spark, phrases)), "score")
        - log_ratios[0]
        - math.log10(1500 + 1)
    )
    log_probs[1:] -= log_ratios[tokens.bounds[2:] - 1] + math.log10(3000 + 1)
    assert (10**log_probs).sum() == pytest.approx(1, abs=1e-5)
    seen_after_a, seen_after_b = log_probs[3:-2].reshape(-1, 2).mean(axis=0)
    assert seen_after_a > seen_after_b + 0.3


def test_held_out_scores_stay_near_unigram_baseline_when_one_context_dominates(spark):
    texts = [f"order {number}on" for number in range(1200)]
    fitted_model = fit_language_model(
        make_corpus(spark, texts), features=SMALL_TABLE, broadcast_words=10
    )
    held_out_df = make_corpus(
        spark, [f"order {number}on order {number + 1}on" for number in range(1300)]
    )
    for n_tokens, base_score, score in collect_by_id(
        fitted_model.score(held_out_df), "n_tokens", "base_score", "score"
    ):
        assert base_score - n_tokens / 2 < score < 0


def test_word_order_and_skip_grams_improve_unseen_text_score(spark, model):
    reversed_text = " ".join(reversed(patterned(999).split()))
    scored_df = model.score(
        make_corpus(spark, [patterned(999), patterned(999, shift=1), reversed_text])
    )
    (
        (matched_score, base_score),
        (mismatched_score, _),
        (reversed_score, reversed_base_score),
    ) = collect_by_id(scored_df, "score", "base_score")
    assert reversed_base_score == pytest.approx(base_score)
    assert matched_score > base_score + 60 and reversed_score < base_score
    assert matched_score > mismatched_score + 30


def test_broadcast_and_joined_counts_are_exact(spark, large_table_plans):
    texts = [
        None,
        "",
        " \t\x0b",
        "A a É é\xa0x",
        "w" * 500 + " " + "w" * 500,
        *(prose(n, 80) for n in range(40)),
    ]
    docs = make_corpus(spark, texts)
    fitted_model = fit_language_model(
        docs, col("doc_id") < 30, SMALL_TABLE, broadcast_words=10
    )
    scored_df = fitted_model.score(docs.union(docs)).select(
        "n_tokens", "n_known", "base_score"
    )
    assert_same_rows(scored_df, reference_unigram_scores(texts * 2, texts[:30]))


def test_single_byte_token_is_independent_of_preceding_whitespace(spark):
    texts = [f"see{separator}a{separator}7" for separator in " \t\n\x0b\x0c\r"]
    docs = make_corpus(spark, texts).repartition(6, "doc_id")
    fitted_model = fit_language_model(docs, features=SMALL_TABLE)
    assert sorted(map(tuple, fitted_model.vocabulary.collect())) == [
        (b"7", 6),
        (b"a", 6),
        (b"see", 6),
        (END_TOKEN, 6),
    ]
    assert_same_rows(
        fitted_model.score(docs).select("n_tokens", "n_known", "base_score"),
        reference_unigram_scores(texts, texts),
    )


def test_empty_training_set_gives_no_known_tokens_and_zero_scores(spark):
    docs = make_corpus(spark, ["some words", None])
    scored_df = fit_language_model(docs, lit(None).cast("boolean"), SMALL_TABLE).score(
        docs
    )
    assert collect_by_id(scored_df, "n_tokens", "n_known", "base_score", "score") == [
        (3, 0, 0, 0),
        (1, 0, 0, 0),
    ]


def test_tree_reduction_weights_updates_by_visit_count(
    spark, monkeypatch, large_table_plans
):
    monkeypatch.setattr(training, "_FAN_IN", 2)
    updates = [
        training._encode_update(0, np.array([n, 0]), np.full((2, BRANCHING_FACTOR), n))
        .to_pylist()[0]
        .values()
        for n in range(7)
    ]
    (merged,) = training._merge_updates(
        create_local_dataframe(spark, updates, training._UPDATE_SCHEMA).repartition(7),
        groups=7,
    ).collect()
    assert training._decode_update(merged.change)[:, 0] == pytest.approx(
        [91 / 21, 0], abs=0.01
    )


def test_update_size_decays_with_prior_visit_count(model):
    def run_step(prior_visits):
        broadcast = SimpleNamespace(
            value=(
                model.weights,
                np.full(len(model.weights), prior_visits, np.int32),
                model.lexicon,
            )
        )
        batches = [pa.record_batch({"text": [patterned(999)]})]
        updates = pa.Table.from_batches(
            training._train_partition(
                model.predictor, broadcast, Pace(0.75, 1), batches
            )
        ).to_pydict()
        return updates["visits"], np.abs(
            training._decode_update(b"".join(updates["change"]))
        ).sum(dtype=float)

    (first_visits, first_update_norm), (later_visits, later_update_norm) = run_step(
        0
    ), run_step(10_000)
    assert later_visits == first_visits and later_update_norm < first_update_norm / 5


def test_training_restores_canonical_numpy_dtypes_after_broadcast(model):
    broadcast_value = pickle.loads(
        pickle.dumps(
            (model.weights, np.zeros(len(model.weights), np.int32), model.lexicon)
        )
    )
    dtypes = []
    predictor = SimpleNamespace(
        learn=lambda weights, visits, *_: dtypes.extend([weights.dtype, visits.dtype])
    )
    list(
        training._train_partition(
            predictor,
            SimpleNamespace(value=broadcast_value),
            Pace(0.75, 1),
            [pa.record_batch({"text": ["a"]})],
        )
    )
    assert dtypes[0] is np.dtype(np.float32) and dtypes[1] is np.dtype(np.int32)


def test_scores_rare_word_occurrences_in_bounded_batches(model, monkeypatch):
    batches = [
        pa.record_batch({"row_id": [n], "row_tag": [0], "text": ["never-seen " * 4]})
        for n in range(6)
    ]
    frequent_broadcast = SimpleNamespace(value=model.lexicon.frequent)
    packed_table = pa.Table.from_batches(
        rare_words._pack_batches(model.predictor, frequent_broadcast, 1, batches)
    )
    model_broadcast = SimpleNamespace(value=(model.weights, model.lexicon))
    shard = model.rare_words.table.toArrow()
    expected = rare_words._score_shard(
        SMALL_TABLE, model_broadcast, packed_table, shard
    ).to_pylist()
    monkeypatch.setattr(rare_words, "_SCORED_USES", 8)
    assert list(map(len, rare_words._unpack_in_batches(SMALL_TABLE, packed_table))) == [
        8,
        8,
        8,
    ]
    assert rare_words._score_shard(
        SMALL_TABLE, model_broadcast, packed_table, shard
    ).to_pylist() == list(map(pytest.approx, expected))
    assert len(expected) == 6 and not len(
        rare_words._score_shard(
            SMALL_TABLE, model_broadcast, packed_table.schema.empty_table(), shard
        )
    )


def test_scoring_uses_single_python_pass(spark, model, monkeypatch):
    docs = make_corpus(spark, [patterned(999) + " never-seen", None])
    calls = []
    original_map_in_arrow = type(docs).mapInArrow
    monkeypatch.setattr(
        type(docs),
        "mapInArrow",
        lambda df, *args: calls.append(df) or original_map_in_arrow(df, *args),
    )
    scored_df = model.score(docs)
    assert len(calls) == 1 and "Python" not in get_physical_plan(scored_df)
    assert collect_by_id(scored_df, "n_tokens") == [182, 1]


def test_samples_outcomes_by_inverse_cdf():
    rng = np.random.default_rng(3)
    weights = rng.normal(size=(64, BRANCHING_FACTOR)).astype(np.float32)
    rows = rng.integers(0, 64, (5, 700))
    priors = (rng.random((700, BRANCHING_FACTOR)) < 0.7).astype(np.float32)
    cumulative_mass = (np.exp(weights[rows].sum(axis=0, dtype=float)) * priors).cumsum(
        axis=1
    )
    expected = (
        cumulative_mass
        > cumulative_mass[:, -1:]
        * np.random.default_rng(4).random((700, 1), np.float32)
    ).argmax(axis=1)
    assert (
        maxent._sample_outcomes(
            weights, rows, priors, np.random.default_rng(4)
        ).tolist()
        == expected.tolist()
    )


def test_mini_batch_scoring_avoids_large_allocations():
    weights = np.zeros((8, BRANCHING_FACTOR), np.float32)
    rows = np.zeros((5, BATCH_TOKENS), np.int64)
    priors = np.full((BATCH_TOKENS, BRANCHING_FACTOR), 1 / BRANCHING_FACTOR, np.float32)
    peak_bytes = []

    def iter_traced_batches():
        tracemalloc.start()
        try:
            yield slice(None), rows, priors, rows[0]
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()

    assert not maxent.compute_log_ratios(
        weights, iter_traced_batches(), BATCH_TOKENS
    ).any()
    assert peak_bytes[0] < priors.nbytes / 2


def test_grouping_tokens_by_node_preserves_probabilities():
    rng = np.random.default_rng(5)
    forest = Forest.of(rng.integers(0, 3, 400), rng.integers(1, 50, 400))
    weights = rng.normal(size=(256, BRANCHING_FACTOR)).astype(np.float32)
    leaves = rng.integers(-1, 400, 3000)
    context_hashes = rng.integers(0, 1 << 32, (5, 3000), np.uint32)
    ungrouped, grouped = (
        list(forest.choices(context_hashes, leaves, 8, by_node))
        for by_node in (False, True)
    )
    assert maxent.compute_log_ratios(weights, grouped, 3000) == pytest.approx(
        maxent.compute_log_ratios(weights, ungrouped, 3000), abs=1e-6
    )
    for _, _, priors, _ in grouped:
        assert (
            np.diff(priors, axis=0).any(axis=1).sum()
            == len(np.unique(priors, axis=0)) - 1
        )


def test_context_does_not_cross_document_boundaries():
    word_hashes = np.arange(1, 8, dtype=np.uint64) << np.uint64(61)
    class_ids = np.arange(7)
    positions = np.array([0, 1, 0, 1, 2, 3, 4])
    selected_indices = np.array([2, 3, 6])
    single_doc_hashes = SMALL_TABLE.hashes(
        word_hashes[2:], class_ids[2:], positions[2:]
    )
    assert np.array_equal(
        SMALL_TABLE.hashes(word_hashes, class_ids, positions)[:, 2:], single_doc_hashes
    )
    assert np.array_equal(
        SMALL_TABLE.hashes(word_hashes, class_ids, positions, selected_indices),
        single_doc_hashes[:, selected_indices - 2],
    )


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    docs = sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    held_out_mask = [zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2 for row in docs]
    training_texts = [
        row["text"] for row, is_held_out in zip(docs, held_out_mask) if not is_held_out
    ]
    rows = sorted(queries.language_model_scores(spark, sample_dir).collect())

    assert [row.held_out for row in rows] == held_out_mask
    assert {row.train_tokens for row in rows} == {
        sum(len(tokens_of(text)) for text in training_texts)
    }
    expected = reference_unigram_scores([row["text"] for row in docs], training_texts)
    assert [(row.n_tokens, row.n_known, row.base_score) for row in rows] == list(
        map(pytest.approx, expected)
    )
    assert (
        np.mean([row.base_score < row.score < 0 for row in rows if row.held_out]) > 0.95
    )
