import math
from collections import Counter, defaultdict
from random import Random

import pytest

from quayside.llm import language_model
from quayside.llm.language_model import (
    FALLBACK_DISCOUNTS,
    KneserNeyModel,
    estimate_discounts,
)
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, documents, spaced_words

BEGIN, END = 0, 1


class ReferenceKneserNey:
    """Reference implementation of textbook modified Kneser-Ney smoothing, using dicts of n-gram tuples."""

    def __init__(self, texts, order):
        self.order = order
        longest_ngrams = [ngram for text in texts for ngram in self.grams(text)]
        self.counts = Counter(
            ngram[start:] for ngram in longest_ngrams for start in range(len(ngram))
        )
        adjusted_counts = Counter(ngram[1:] for ngram in self.counts if len(ngram) > 1)
        adjusted_counts.update(
            {
                ngram: count
                for ngram, count in self.counts.items()
                if len(ngram) == order or ngram[0] == BEGIN
            }
        )
        self.following = defaultdict(Counter)
        for ngram, count in adjusted_counts.items():
            self.following[ngram[:-1]][ngram[-1]] = count
        counts_of_counts = Counter(
            (len(ngram), count) for ngram, count in adjusted_counts.items()
        )
        self.discounts = [
            estimate_discounts(*(counts_of_counts[n, k] for k in (1, 2, 3, 4)))
            for n in range(1, order + 1)
        ]

    def grams(self, text):
        tokens = [BEGIN, *spaced_words(text), END]
        return [
            tuple(tokens[max(end - self.order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.following[()]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        counts = self.following[ngram[:-1]]
        if not counts:
            return lower_order_prob
        discounts = [0, *self.discounts[len(ngram) - 1]]
        backoff_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            counts[ngram[-1]]
            - discounts[min(counts[ngram[-1]], 3)]
            + backoff_mass * lower_order_prob
        ) / counts.total()

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def make_markov_text(seed, n_words):
    """Generate Markov-chain text with heavy-tailed word frequencies and a preferred successor per word."""
    rng, word_ids = Random(seed), [0]
    for _ in range(n_words):
        word_ids.append(
            word_ids[-1] * 7 % 50 if rng.random() < 0.5 else int(rng.paretovariate(0.6))
        )
    return " ".join(f"Word{word_id}" for word_id in word_ids[1:])


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_implementation(spark, tmp_path, order):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(make_markov_text(seed, seed % 60) for seed in range(600)),
        *["the same again"] * 300,
    ]
    test_texts = [
        *EDGE_CASE_TEXTS,
        "never seen",
        *train_texts[100:120],
        *(make_markov_text(-seed - 1000, 30) for seed in range(10)),
    ]
    reference = ReferenceKneserNey(train_texts, order)
    KneserNeyModel.train(documents(spark, train_texts), str(tmp_path), order)
    model = KneserNeyModel.load(spark, str(tmp_path))
    assert (
        model.bits > 0
        and model.discounts == reference.discounts != [list(FALLBACK_DISCOUNTS)] * order
    )

    unigram_counts = Counter(
        {
            ngram[0]: count
            for ngram, count in reference.counts.items()
            if len(ngram) == 1
        }
    )
    assert (model.n_tokens, model.n_types) == (
        unigram_counts.total(),
        len(unigram_counts),
    )
    actual = collect_by_id(
        model.score(documents(spark, test_texts)),
        "n_tokens",
        "n_known",
        "unigram_score",
        "score",
    )
    for doc_id, text in enumerate(test_texts):
        counts = [unigram_counts[token] for token in (*spaced_words(text), END)]
        baseline = sum(
            math.log10((count + 1) / (unigram_counts.total() + len(unigram_counts) + 1))
            for count in counts
        )
        expected = (
            len(counts),
            sum(map(bool, counts)),
            baseline,
            reference.score(text),
        )
        assert actual[doc_id] == pytest.approx(expected, rel=1e-12)
    if order > 1:
        held_out = [
            actual[doc_id] for doc_id in range(len(test_texts) - 10, len(test_texts))
        ]
        assert sum(score for *_, score in held_out) > sum(
            baseline for *_, baseline, _ in held_out
        )


def test_scores_match_reference_when_buckets_share_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(language_model, "bucket_bits", lambda texts: 7)
    monkeypatch.setattr(language_model, "_FEW_FILES_BITS", 1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_markov_text(seed, seed % 60) for seed in range(300)),
    ]
    model = KneserNeyModel.train(documents(spark, texts[:250]), str(tmp_path))
    reference = ReferenceKneserNey(texts[:250], 3)
    assert (
        len(list(tmp_path.rglob("*.arrow"))) == 3 * 4
        and model.discounts == reference.discounts
    )
    expected = dict(enumerate(map(reference.score, texts)))
    assert collect_by_id(
        model.score(documents(spark, texts)), "score"
    ) == pytest.approx(expected, rel=1e-12)


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKneserNey(
        [make_markov_text(seed, 40) for seed in range(100)], 3
    )
    tokens = [*reference.following[()], "unknown"]
    for context in [
        (BEGIN,),
        (BEGIN, "word1"),
        ("word1", "word7"),
        ("unknown", "word2"),
    ]:
        assert sum(
            reference.probability((*context, token)) for token in tokens
        ) == pytest.approx(1)


def test_discount_estimation_and_fallback():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts(5, 0, 1, 1)
        == estimate_discounts(10, 1, 50, 1)
        == list(FALLBACK_DISCOUNTS)
    )


def test_model_trained_on_empty_corpus_assigns_probability_one(spark, tmp_path):
    model = KneserNeyModel.train(documents(spark, []), str(tmp_path))
    scored_df = model.score(documents(spark, ["a b"]))
    assert collect_by_id(scored_df, "n_tokens", "n_known", "score", "perplexity") == {
        0: (3, 0, 0, 1)
    }
