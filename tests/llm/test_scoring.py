"""Tests for the window network against a reference, and for model scores on held-out text."""

import random
from dataclasses import replace

import numpy as np
import pytest

from cytotally.llm import window_network as network
from cytotally.llm.parameter_table import BROADCAST_SETTING
from cytotally.llm.scoring import (
    count_words,
    build_frequency_model,
    choose_merge_count,
    score_corpus,
    score_documents,
    train_model,
)
from tests.llm.corpora import documents
from tests.support import collect_sorted_rows, settings


def make_random_network(n_classes=network.N_CLASSES, scale=0.3, seed=0):
    """Build a network with random parameters and one class per symbol."""
    rng = np.random.default_rng(seed)
    symbols = np.arange(n_classes + 1)
    params = network.initial_weights(np.ones(n_classes), 0), network.initial_embeddings(
        symbols, 0
    )
    return network.Network(
        *(rng.normal(0, scale, param.shape) for param in params), symbols
    )


def make_markov_text(rng, n_words):
    """Sample words from a 40-word Markov chain in which each word has two possible successors."""
    states = np.cumsum([rng.randrange(40), *rng.choices([1, 7], k=n_words - 1)])
    return [f"w{state % 40}" for state in states]


@pytest.mark.parametrize("scale", [1, 300])
def test_probabilities_sum_to_one_for_fixed_context(scale):
    windows = [
        np.array([5, 900, symbol, 77, 4000]) for symbol in range(network.N_CLASSES)
    ]
    stream = network.concat_with_padding(windows)
    log_probs = make_random_network(scale=0.3 * scale).log_probabilities(stream)[
        stream != network.PADDING
    ]
    assert np.exp(log_probs.reshape(-1, 5)[:, 2]).sum() == pytest.approx(1)


def test_context_is_bidirectional_and_stops_at_document_boundaries():
    def compute_log_probs(symbols):
        stream = network.concat_with_padding([np.array(symbols), np.array([1, 2])])
        return make_random_network().log_probabilities(stream)[
            stream != network.PADDING
        ]

    changed = ~np.isclose(
        compute_log_probs([1, 2, 3, 4, 5]), compute_log_probs([1, 2, 3, 99, 5])
    )
    assert changed.tolist() == [False, True, True, True, True, False, False]


def test_gradients_match_finite_differences():
    net = make_random_network()
    rng = np.random.default_rng(1)
    stream = network.concat_with_padding(rng.integers(network.N_CLASSES, size=(3, 40)))
    weight_grads, symbols, embedding_grads = net.loss_gradients(stream)
    for step in (make_random_network(scale=1e-6, seed=seed) for seed in range(1, 5)):
        perturbed = (
            replace(net, weights=net.weights + sign * step.weights) for sign in (1, -1)
        )
        ll_plus, ll_minus = (
            model.log_probabilities(stream).sum() for model in perturbed
        )
        assert weight_grads @ step.weights == pytest.approx(
            (ll_minus - ll_plus) / 2, rel=1e-4
        )
        perturbed = (
            replace(net, embeddings=net.embeddings + sign * step.embeddings)
            for sign in (1, -1)
        )
        ll_plus, ll_minus = (
            model.log_probabilities(stream).sum() for model in perturbed
        )
        expected = pytest.approx((ll_minus - ll_plus) / 2, rel=1e-4)
        assert (embedding_grads * step.embeddings[symbols]).sum() == expected


def test_training_updates_only_embeddings_of_input_symbols():
    net = make_random_network()
    net.train(
        network.concat_with_padding([np.array([3, 900, 3, 77])]), learning_rate=0.02
    )
    changed = (net.embeddings != make_random_network().embeddings).any(axis=1)
    assert np.flatnonzero(changed).tolist() == [3, 77, 900, network.N_CLASSES]


def score_text_reference(model, text):
    """Compute log-likelihood from collected tables with a full hierarchical softmax per word."""
    vocabulary = {row.word.decode(): row[1:] for row in model.vocabulary.collect()}
    rows = model.learned.rows.collect()
    deltas = {row.symbol: np.frombuffer(row.vector, "<i2") / 1024 for row in rows}
    weights = network.initial_weights(model.totals, model.seed).reshape(-1, 16)
    weights = np.ravel(
        [row + deltas[n - 2**63] for n, row in enumerate(weights)]
    ).reshape(-1, 32)
    entries = [vocabulary[word] for word in text.split()]
    symbols = np.array(
        [2**63 - 1] * 2 + [symbol for _, symbol, _ in entries] + [2**63 - 1] * 2
    )
    embedding_deltas = [deltas.get(symbol, np.zeros(16)) for symbol in symbols]
    embeddings = network.initial_embeddings(symbols, model.seed) + embedding_deltas
    log_prob = 0
    for i, (n, _, word_class) in enumerate(entries):
        hidden = np.tanh(embeddings[[i, i + 1, i + 3, i + 4]].ravel() @ weights[:64])
        hidden[-1], (group, member) = 1, divmod(word_class, 64)
        for offset, target in ((64, group), (128 + 64 * group, member)):
            exp_logits = np.exp(weights[offset : offset + 64] @ hidden)
            log_prob += np.log(exp_logits[target] / exp_logits.sum())
        log_prob += np.log((n + 0.5) / model.totals[word_class])
    return log_prob


def test_scores_match_reference_with_broadcast_disabled(spark, as_if_large):
    rng = random.Random(2)
    rare_word_texts = [" ".join(f"r{n}-{pos}" for pos in range(500)) for n in range(10)]
    texts = rare_word_texts + [" ".join(make_markov_text(rng, 300)) for _ in range(20)]
    docs = documents(spark, enumerate(texts))
    options = {"merges": 2, "lane_words": 2_000}
    model = train_model(docs, **options)
    with settings(spark, {BROADCAST_SETTING: "-1"}):
        actual = dict(
            collect_sorted_rows(
                score_corpus(docs, **options), "doc_id", "log_likelihood"
            )
        )
    for doc_id in (0, 15):
        assert actual[doc_id] == pytest.approx(
            score_text_reference(model, texts[doc_id]), rel=1e-5
        )


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(0)
    docs = documents(
        spark, [(n, " ".join(make_markov_text(rng, 1000))) for n in range(500)]
    )
    model = train_model(docs, merges=2, lane_words=130_000)
    held_out = [make_markov_text(rng, 60) for _ in range(50)]
    texts = [
        " ".join(words).encode()
        for words in held_out + [rng.sample(w, 60) for w in held_out]
    ]
    ordered_scores, shuffled_scores = np.split(model.score(texts)[1], 2)
    unigram_scores = build_frequency_model(count_words(docs)).score(texts)[1]
    assert unigram_scores.mean() / 60 == pytest.approx(
        np.log(12_500 / (500_000 + 2**19)), abs=0.02
    )
    assert ordered_scores.min() > shuffled_scores.max()
    assert ordered_scores.mean() / 60 > -1


def test_edge_case_rows_are_fully_scored_and_training_is_partition_independent(spark):
    rng = random.Random(1)
    rows = [(1, None), (2, " \n"), (None, "one"), (3, "a b c"), (3, "a b c")]
    rows += [(4, " ".join(make_markov_text(rng, 30_000)))]
    docs = documents(spark, rows)
    model = train_model(docs, merges=1)
    retrained = train_model(documents(spark, rows[::-1]).repartition(2), merges=1)
    assert collect_sorted_rows(model.learned.rows) == collect_sorted_rows(
        retrained.learned.rows
    )
    actual = collect_sorted_rows(score_documents(docs, model))
    assert [row[:2] for row in actual] == [
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 3),
        (3, 3),
        (4, 30_000),
    ]
    assert actual[1][2:] == actual[2][2:] == (0, None)
    assert actual[3][2] == pytest.approx(model.score([b"a b c"])[1][0], rel=1e-5)
    assert actual[5][3] == pytest.approx(np.exp(-actual[5][2] / 30_000))


def test_corpus_without_words_has_zero_log_likelihood(spark):
    scores_df = score_corpus(documents(spark, [(1, None), (2, " ")]), merges=1)
    assert collect_sorted_rows(scores_df) == [(1, 0, 0, None), (2, 0, 0, None)]


def test_word_count_lookup_has_no_collisions(spark):
    counts = {f"w{n}": n % 4 for n in range(20_000)}
    docs = documents(
        spark, [(0, " ".join(f"{word} " * n for word, n in counts.items()))]
    )
    scores = build_frequency_model(count_words(docs)).score(
        [word.encode() for word in counts]
    )[1]
    assert np.ptp(scores - np.log(np.array([*counts.values()]) + 0.5)) < 1e-3


def test_every_frequent_word_gets_a_symbol_and_merge_count_scales_with_corpus(spark):
    text = " ".join(f"w{n}" for n in range(5_000))
    model = train_model(
        documents(spark, [(n, text) for n in range(3)]), merges=1, min_count=3
    )
    assert (
        model.learned.rows.join(model.vocabulary, "symbol", "left_semi").count()
        == 5_000
    )
    assert [
        choose_merge_count(n_words, 500_000) for n_words in (0, 10**6, 10**8, 10**10)
    ] == [3, 3, 8, 15]


def test_probabilities_sum_to_one_for_larger_network():
    stream = network.concat_with_padding(
        np.array([5_000, symbol]) for symbol in range(71**2)
    )
    log_probs = make_random_network(71**2).log_probabilities(stream)
    assert np.exp(log_probs[stream != network.PADDING][1::2]).sum() == pytest.approx(1)
