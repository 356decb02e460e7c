import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from lotwatch.llm.lm_scoring import LanguageModel, TrainingConfig
from lotwatch.llm.log_bilinear import SPELLING_BITS, NetworkConfig, LogBilinear
from lotwatch.llm.queries import language_model_scores
from tests.llm import corpus
from tests.llm.corpus import make_docs_df, random_words

pytestmark = pytest.mark.usefixtures("side_by_side")

VOCABULARY = random_words("vocabulary", 300)
TRAINING_DOCS = [
    (n, " ".join(random.Random(n).choices(VOCABULARY, range(300, 0, -1), k=60)))
    for n in range(100)
]
SMALL_TRAINING_PLAN = TrainingConfig(
    max_units=32, max_resident_tokens=100, stages=1, shard_tokens=2_000
)


def assert_unigram_metrics(rows, texts, training_texts):
    counts = Counter(
        token for text in training_texts for token in [*corpus.spaced_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for row, text in zip(rows, texts, strict=True):
        token_counts = [counts[token] for token in [*corpus.spaced_words(text), None]]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(count > 0 for count in token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts),
            rel=1e-9,
        )


def test_job_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir
):
    texts = dict(corpus.read_table_rows(data_dir, "documents", "doc_id", "text"))
    rows = language_model_scores(spark, data_dir).collect()
    assert len(rows) == len(texts) and all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 1) for row in rows
    )
    train_rows = [row for row in rows if not row.held_out]
    held_out_rows = [row for row in rows if row.held_out]
    assert_unigram_metrics(
        rows,
        [texts[row.doc_id] for row in rows],
        [texts[row.doc_id] for row in train_rows],
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in train_rows)
    }
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.1 * sum(
        row.n_tokens for row in held_out_rows
    )


def test_network_learns_word_order_and_stays_normalised():
    token_codes = (
        np.tile(np.random.default_rng(0).permutation(50), 6_000) << SPELLING_BITS
    )
    network = LogBilinear(np.linspace(2, 1, 50), NetworkConfig(), seed=0)
    network.train(
        token_codes, np.arange(0, len(token_codes) + 1, 100), np.random.default_rng(0)
    )
    forward_log_probs, reversed_log_probs = (
        network.log_probabilities(sequence, np.array([0, 100]))
        for sequence in (token_codes[:100], token_codes[99::-1])
    )
    assert (
        forward_log_probs.mean()
        > math.log(0.5)
        > math.log(1 / 50)
        > reversed_log_probs.mean()
    )

    continuations = np.column_stack(
        [np.tile(token_codes[:2], (50, 1)), np.arange(50) << SPELLING_BITS]
    ).ravel()
    probabilities = np.exp(
        network.log_probabilities(continuations, np.arange(0, 151, 3))
    )
    assert probabilities[2::3].sum() == pytest.approx(1, abs=1e-5)
    assert probabilities[::3] == pytest.approx(probabilities[0], rel=1e-4)


def test_batched_scores_match_reference_forward_pass():
    rng = np.random.default_rng(1)
    word_masses = np.linspace(9_000, 500, 20)
    n_spelled = 3
    spellings = rng.random((n_spelled, 64, 64), np.float32)
    masses = np.append(word_masses, spellings.sum(axis=(1, 2)))
    network = LogBilinear(masses, NetworkConfig(), 0, spellings)
    network.weights[:] = rng.normal(0, 0.5, network.weights.shape)
    sqrt_probs = np.sqrt(masses / masses.sum())
    unit_to_class = np.unique(
        np.floor(sqrt_probs.cumsum() - sqrt_probs), return_inverse=True
    )[1]
    sizes = [len(masses), unit_to_class.max() + 1, 64, 64, len(masses), 1, 64, 64]
    *output_embs, unit_emb, start_emb, first_emb, second_emb, position_weights = (
        np.split(network.weights, np.cumsum(sizes))
    )

    def softmax_probability(hidden, vectors, priors, target):
        unnormalised = priors * np.exp(vectors @ hidden)
        return unnormalised[target] / unnormalised.sum()

    def forward(sequence):
        context = [start_emb[0]] * 3
        for unit, first, second in sequence:
            hidden = sum(
                weights * vector for weights, vector in zip(position_weights, context)
            )
            softmax_levels = [
                (masses * (unit_to_class == unit_to_class[unit]), unit),
                (np.bincount(unit_to_class, masses), unit_to_class[unit]),
            ]
            if is_spelled := unit >= len(word_masses):
                spelling_masses = spellings[unit - len(word_masses)]
                softmax_levels += [
                    (spelling_masses.sum(axis=1), first),
                    (spelling_masses[first], second),
                ]
            yield sum(
                math.log(softmax_probability(hidden, vectors, *level))
                for vectors, level in zip(output_embs, softmax_levels)
            )
            context.insert(
                0, unit_emb[unit] + is_spelled * (first_emb[first] + second_emb[second])
            )

    tokens = rng.integers([len(masses), 64, 64], size=(300, 3))
    tokens[tokens[:, 0] < len(word_masses), 1:] = 0
    offsets = np.array([0, 1, 3, 100, 300])
    expected = [
        log_prob
        for sequence in np.split(tokens, offsets[1:-1])
        for log_prob in forward(sequence)
    ]
    assert network.log_probabilities(tokens @ [4096, 64, 1], offsets) == pytest.approx(
        expected, abs=1e-4
    )


def test_distinguishes_rare_words_by_context(spark):
    rare_words = VOCABULARY[:40]
    trigrams = [
        f"{prev_word} {word} {next_word}"
        for prev_word, word, next_word in zip(
            ["north", "south"] * 20, rare_words, ["cold", "warm"] * 20
        )
    ]
    docs_df = make_docs_df(
        spark,
        [(n, " ".join(random.Random(n).sample(trigrams, 40))) for n in range(1_500)],
    )
    model = LanguageModel.fit(
        docs_df, plan=TrainingConfig(max_units=5, max_resident_tokens=5, stages=1)
    )
    north_word, south_word = rare_words[:2]
    texts = [
        f"{prev_word} {word} {next_word}"
        for prev_word, next_word in (("north", "cold"), ("south", "warm"))
        for word in (north_word, south_word)
    ]
    scores = [
        row.score
        for row in model.score(make_docs_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]
    assert scores[0] > scores[1] + 0.5 and scores[3] > scores[2] + 0.5


def test_trained_token_probabilities_sum_to_one(spark):
    model = LanguageModel.fit(
        make_docs_df(spark, TRAINING_DOCS),
        NetworkConfig(learning_rate=1.0),
        SMALL_TRAINING_PLAN,
    )
    n_units = model.vocabulary.unit_of_beginning.max() + 1
    word_codes = np.arange(model.vocabulary.unknown_unit + 1) << SPELLING_BITS
    spelled_codes = np.arange(
        len(word_codes) << SPELLING_BITS, n_units << SPELLING_BITS
    )
    codes = np.append(
        word_codes, spelled_codes[model.network.spelling_masses(spelled_codes) > 0]
    )
    sequences = np.column_stack(
        [np.tile(codes[[3, -1]], (len(codes), 1)), codes]
    ).ravel()
    last_token_probs = np.exp(
        model.network.log_probabilities(sequences, np.arange(0, len(sequences) + 1, 3))
    )[2::3]
    assert len(
        codes
    ) > 0.99 * model.vocabulary.n_distinct and last_token_probs.sum() == pytest.approx(
        1, abs=1e-5
    )


def test_untrained_network_matches_unigram_model(spark):
    model = LanguageModel.fit(
        make_docs_df(spark, TRAINING_DOCS),
        NetworkConfig(learning_rate=0.0),
        SMALL_TRAINING_PLAN,
    )
    for row in model.score(
        make_docs_df(spark, [*TRAINING_DOCS[:5], (7, "never seen")])
    ).collect():
        assert row.score == pytest.approx(row.base_score, rel=1e-6)


def test_scores_are_independent_of_partitioning_and_resident_token_limit(spark):
    docs_df = make_docs_df(spark, TRAINING_DOCS)
    models = LanguageModel.fit(docs_df, plan=SMALL_TRAINING_PLAN), LanguageModel.fit(
        docs_df.repartition(5),
        plan=replace(SMALL_TRAINING_PLAN, max_resident_tokens=999),
    )
    baseline_scores, variant_scores = (
        np.array(model.score(docs_df).orderBy("doc_id").collect()) for model in models
    )
    assert baseline_scores == pytest.approx(variant_scores, rel=1e-6)


def test_edge_case_rows(spark):
    long_text = " ".join(random.Random(0).choices(VOCABULARY, k=300_000))
    rows = [
        (1, None),
        (2, ""),
        (None, "A a É é"),
        *[(3, "twice over")] * 2,
        (4, long_text),
        (5, "x" * 100_000),
    ]
    model = LanguageModel.fit(
        corpus.with_conflicting_columns(make_docs_df(spark, rows[:-1])),
        plan=SMALL_TRAINING_PLAN,
    )
    scored_rows = model.score(
        corpus.with_conflicting_columns(make_docs_df(spark, rows)),
        keep=["text", "score", "row"],
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        -math.inf < row.score < 0 and row.row == "untouched" for row in scored_rows
    )
    assert_unigram_metrics(
        scored_rows, [row.text for row in scored_rows], [text for _, text in rows[:-1]]
    )


def test_empty_tables(spark):
    model = LanguageModel.fit(make_docs_df(spark, []), plan=SMALL_TRAINING_PLAN)
    assert model.score(make_docs_df(spark, [])).collect() == []
    assert tuple(model.score(make_docs_df(spark, [(1, "two words")])).first()) == (
        1,
        3,
        0,
        0.0,
        0.0,
        1.0,
    )
