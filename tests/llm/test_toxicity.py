"""Test the toxicity classifier on synthetic texts and labels, with nonsense stems in place of abusive language."""

from random import Random

import numpy as np

from quayside.llm import toxicity
from quayside.llm.logistic import SparseMatrix, fit_logistic
from quayside.llm.queries import load, train_moderation_chain
from quayside.llm.toxicity import ToxicityChain
from quayside.session import create_local_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_random_text,
)

CATEGORIES = ["insult", "threat", "toxic"]


def remark(seed, *stems):
    rng = Random(seed)
    return " ".join(
        [
            make_random_text(seed, 40, vocabulary=300),
            *(f"{stem}{rng.randrange(10**6)}" for stem in stems * 2),
        ]
    )


def label_table(spark, rows):
    return create_local_dataframe(
        spark, rows, "doc_id bigint, insult int, threat int, toxic int"
    )


def test_sparsely_labeled_category_learns_from_earlier_classifiers(spark, tmp_path):
    label_pairs = [(i % 4 == 0, i % 5 == 0) for i in range(600)]
    texts = [
        remark(seed, *["grumph"] * insult, *["zork"] * threat)
        for seed, (insult, threat) in enumerate(label_pairs)
    ]
    labels = [
        (doc_id, *map(int, pair), int(any(pair)) if doc_id < 20 else None)
        for doc_id, pair in enumerate(label_pairs)
    ]
    labels += [(None, 1, 1, 1), (9999, 1, 1, 1), (1, None, None, None), labels[0]]
    trained_chain = ToxicityChain.train(
        documents(spark, texts), label_table(spark, labels), CATEGORIES
    )
    trained_chain.save(spark, f"{tmp_path}/chain.json")
    chain = ToxicityChain.load(spark, f"{tmp_path}/chain.json")
    assert (
        not any(chain.links[2].text_weights) and min(chain.links[2].earlier_weights) > 1
    )

    mostly_clean_text = f"{make_random_text(0, 50_000)} zork"
    test_docs = documents(
        spark,
        [
            remark(1000, "Grumph"),
            remark(1001, "zork"),
            remark(1002),
            *EDGE_CASE_TEXTS,
            mostly_clean_text,
        ],
    )
    scores = collect_by_id(chain.score(test_docs), "p_insult", "p_threat", "p_toxic")
    assert [[round(p) for p in scores[doc_id]] for doc_id in range(3)] == [
        [1, 0, 1],
        [0, 1, 1],
        [0, 0, 0],
    ]
    assert sorted(
        collect_by_id(chain.drop_toxic(test_docs, ["toxic"]), "text")
    ) == list(range(2, len(scores)))


def test_later_classifiers_train_only_on_out_of_fold_probabilities(spark, monkeypatch):
    fit_calls = []

    def fake_fit_link(inputs, label, train_mask, feature_scales):
        """Record the call and return weights whose constant prediction identifies this fit."""
        fit_calls.append((inputs, train_mask))
        return np.full(inputs.n_columns, float(len(fit_calls)))

    monkeypatch.setattr(toxicity, "_fit_link", fake_fit_link)
    labels = label_table(spark, [(doc_id, 0, 0, 0) for doc_id in range(60)])
    ToxicityChain.train(
        documents(spark, map(remark, range(60))),
        labels,
        CATEGORIES[:2],
        max_examples=30,
    )
    probabilities = fit_calls[-1][0].times(np.array([0, 1]))
    fit_indices = np.rint(np.log(probabilities / (1 - probabilities))).astype(int) - 1
    assert len(probabilities) == 30 and set(fit_indices) == {1, 2, 3}
    assert not any(
        fit_calls[fit_index][1][row_index]
        for row_index, fit_index in enumerate(fit_indices)
    )


def test_logistic_fit_converges_to_minimum_loss():
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(50, 4))
    labels = rng.integers(2, size=50)
    inputs = SparseMatrix(*np.nonzero(dense), dense.ravel(), *dense.shape)
    weights = fit_logistic(
        inputs, labels, np.arange(50) < 40, np.arange(4) < 3, penalty=0.01
    )
    gradient = (
        dense[:40].T @ (1 / (1 + np.exp(-dense[:40] @ weights)) - labels[:40]) / 40
        + 0.01 * weights
    )
    assert weights[3] == 0 and np.abs(gradient[:3]).max() < 1e-7


def test_small_scale_features_are_regularized_but_still_fitted():
    rng = np.random.default_rng(2)
    scales = np.array([1, 0.5, 0.05, 0.001])
    dense = rng.normal(size=(50, 4))
    labels = rng.integers(2, size=50)
    inputs = SparseMatrix(*np.nonzero(dense), dense.ravel(), *dense.shape)
    weights = fit_logistic(inputs, labels, np.ones(50, bool), scales, penalty=0.01)
    gradient = (
        scales * (dense.T @ (1 / (1 + np.exp(-dense @ weights)) - labels)) / 50
        + 0.01 * weights / scales
    )
    assert weights.all() and np.abs(gradient).max() < 1e-7


def test_near_duplicates_do_not_displace_predictive_features(spark):
    near_duplicates = [f"{make_random_text(0, 2000)} zork copy{i}" for i in range(150)]
    texts = [
        *near_duplicates,
        *(remark(seed, "zork") for seed in range(50)),
        *map(remark, range(50, 400)),
    ]
    labels = label_table(
        spark, [(doc_id, None, None, int(doc_id < 200)) for doc_id in range(len(texts))]
    )
    chain = ToxicityChain.train(documents(spark, texts), labels, ["toxic"])
    assert list(
        collect_by_id(
            chain.drop_toxic(
                documents(spark, [remark(-1, "zork"), remark(999)]), ["toxic"]
            ),
            "text",
        )
    ) == [1]


def test_learns_rare_stem_alongside_common_stem(spark):
    stems = [["zork"]] * 60 + [["grumph"]] * 4 + [[]] * 336
    docs = documents(
        spark, [remark(seed, *doc_stems) for seed, doc_stems in enumerate(stems)]
    )
    labels = label_table(
        spark,
        [
            (doc_id, None, None, len(doc_stems))
            for doc_id, doc_stems in enumerate(stems)
        ],
    )
    test_docs = documents(
        spark,
        [remark(1000, "zork"), remark(1001, "grumph"), *map(remark, range(1002, 1050))],
    )
    non_toxic_docs = ToxicityChain.train(docs, labels, ["toxic"]).drop_toxic(
        test_docs, ["toxic"]
    )
    assert sorted(collect_by_id(non_toxic_docs, "text")) == list(range(2, 50))


def test_single_class_labels_yield_constant_predictions(spark):
    docs = documents(spark, ["a", None])
    chain = ToxicityChain.train(
        docs, label_table(spark, [(0, 1, 0, None), (1, 1, 0, None)]), CATEGORIES
    )
    assert set(
        collect_by_id(chain.score(docs), "p_insult", "p_threat", "p_toxic").values()
    ) == {(1, 0, 0)}


def test_recall_and_precision_on_held_out_documents(spark, large_dir):
    docs = load(spark, large_dir)
    labels = load(spark, large_dir, "labels")
    chain = train_moderation_chain(docs, labels.filter("doc_id % 4 != 0"))
    rows = (
        chain.score(docs.join(labels.filter("doc_id % 4 = 0"), "doc_id"))
        .select("toxic", "p_toxic")
        .collect()
    )
    flagged_labels = [label for label, probability in rows if probability > 0.5]
    assert sum(flagged_labels) >= 0.9 * sum(label for label, _ in rows) and sum(
        flagged_labels
    ) >= 0.98 * len(flagged_labels)


def test_detects_toxic_documents_in_every_language(spark, medium_dir):
    docs = load(spark, medium_dir)
    labels = load(spark, medium_dir, "labels")
    rows = (
        train_moderation_chain(docs, labels)
        .score(docs.join(labels, "doc_id"))
        .drop("text")
        .collect()
    )
    for language in ("en", "de", "fr", "es"):
        assert (
            np.mean(
                [
                    row.p_toxic > 0.5
                    for row in rows
                    if row.toxic and row.lang == language
                ]
            )
            >= 0.75
        ), language
    assert not any(row.p_toxic > 0.5 for row in rows if not row.toxic)


def test_long_passage_does_not_displace_features_of_other_categories(spark):
    passage = " ".join(f"{i}boilerplate" for i in range(1000, 1450))
    texts = [
        f"{make_random_text(seed, 1500, vocabulary=300)} {passage}"
        for seed in range(2000, 2120)
    ]
    texts += [
        *(remark(seed, "zork") for seed in range(20)),
        *map(remark, range(20, 280)),
    ]
    labels = [
        (doc_id, int(doc_id < 120), int(120 <= doc_id < 140))
        for doc_id in range(len(texts))
    ]
    labels = create_local_dataframe(spark, labels, "doc_id bigint, junk int, toxic int")
    chain = ToxicityChain.train(documents(spark, texts), labels, ["junk", "toxic"])
    scores = collect_by_id(
        chain.score(documents(spark, [passage, remark(1000, "zork"), remark(1001)])),
        "p_junk",
        "p_toxic",
    )
    assert [[round(p) for p in scores[doc_id]] for doc_id in range(3)] == [
        [1, 0],
        [0, 1],
        [0, 0],
    ]
