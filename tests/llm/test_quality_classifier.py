"""Tests that the perplexity filter keeps unseen prose in each language and drops low-quality text."""

import random

import pytest

from tallyboard.llm.documents import BLOCK_BYTES_SETTING
from tallyboard.llm.near_copies import fingerprint, select_representatives
from tallyboard.llm.quality_classifier import (
    QualityClassifier,
    filter_trusted_documents,
)
from tests.helpers import make_df, rows, settings
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    make_low_quality_texts,
    make_prose,
)

CLEAN_ROWS = [
    (n, make_prose(n, lang), lang) for n, lang in enumerate(["aa", "aa", "bb"] * 60)
]
LOW_QUALITY_ROWS = [
    (1000 + 10 * offset + n, text, lang)
    for offset, lang in enumerate(["aa", "bb"])
    for n, text in enumerate(make_low_quality_texts(offset, lang).values())
]
ALL_ROWS = [*CLEAN_ROWS, *LOW_QUALITY_ROWS, *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def classifier(spark):
    label_rows = [
        *((n, 1) for n in range(90)),
        (0, 1),
        (1000, 0),
        (1001, None),
        (None, 1),
        (9001, 1),
    ]
    labels = make_df(spark, "doc_id bigint, quality int", label_rows)
    return QualityClassifier.fit(
        filter_trusted_documents(make_documents_df(spark, ALL_ROWS), labels)
    )


def test_keeps_clean_texts_and_rejects_low_quality_and_blank_texts(spark, classifier):
    actual = collect_by_doc_id(
        classifier.classify(make_documents_df(spark, ALL_ROWS)), ALL_ROWS
    )
    assert all(actual[doc_id].kept for doc_id in [*range(180), 9004, 9007, 9010, None])
    assert not any(
        actual[doc_id].kept for doc_id, _, _ in [*LOW_QUALITY_ROWS, *EDGE_CASE_ROWS[:3]]
    )
    assert actual[-9008][1:] == actual[2**62][1:]
    assert actual[90].threshold == actual[91].threshold != actual[92].threshold


def test_filter_leaves_clean_corpus_unchanged(spark, classifier, as_if_large):
    docs = make_documents_df(spark, CLEAN_ROWS)
    assert rows(classifier.filter(docs)) == rows(docs)


def test_untrained_classifier_keeps_all_non_blank_texts(spark):
    untrained = QualityClassifier.fit(make_documents_df(spark, []))
    assert untrained.filter(
        make_documents_df(spark, [*LOW_QUALITY_ROWS, *EDGE_CASE_ROWS[:3]])
    ).count() == len(LOW_QUALITY_ROWS)


def make_near_duplicates(count):
    """Yield near-duplicate rows of one synthetic text, each with three words replaced."""
    for doc_id in range(2000, 2000 + count):
        words = make_prose("copied").split()
        rng = random.Random(doc_id)
        for pos, word in zip(
            rng.sample(range(len(words)), 3), make_prose(doc_id).split()[1:]
        ):
            words[pos] = word
        yield doc_id, " ".join(words), "aa"


@pytest.mark.parametrize("n_trusted", [30, 300])
def test_threshold_is_stable_with_one_third_near_duplicates(spark, n_trusted):
    clean = [(n, make_prose(n), "aa") for n in range(400)]
    duplicates = list(make_near_duplicates(202))

    def fit_and_classify(trusted_rows, doc_rows):
        fitted = QualityClassifier.fit(make_documents_df(spark, trusted_rows))
        return collect_by_doc_id(
            fitted.classify(make_documents_df(spark, doc_rows)), doc_rows
        )

    baseline = fit_and_classify(clean[:n_trusted], [*clean, *LOW_QUALITY_ROWS[:4]])
    skewed = fit_and_classify(
        [*clean[:n_trusted], *duplicates[:80]],
        [*clean, *LOW_QUALITY_ROWS[:4], *duplicates],
    )
    assert skewed[399].threshold == pytest.approx(baseline[399].threshold, rel=0.1)
    assert not any(skewed[doc_id].kept for doc_id, _, _ in LOW_QUALITY_ROWS[:4])
    assert all(skewed[doc_id].kept for doc_id, _, _ in [*clean, *duplicates])


def test_exact_and_near_duplicates_have_one_representative(spark):
    docs = make_documents_df(
        spark,
        [*CLEAN_ROWS, *CLEAN_ROWS[:9], *make_near_duplicates(90), *EDGE_CASE_ROWS[:4]],
    )
    assert select_representatives(docs).count() == len(CLEAN_ROWS) + 2


def test_rejects_lowercase_gibberish_and_spam(spark, classifier):
    # Both texts are synthetic.
    rng = random.Random(0)
    gibberish = " ".join(
        "".join(rng.choices("bcdfghklmnprst", k=6)) for _ in range(300)
    )
    doc_rows = [
        *CLEAN_ROWS,
        (3000, gibberish, "aa"),
        (3001, "buy cheap pills casino bonus " * 60, "aa"),
    ]
    actual = collect_by_doc_id(
        classifier.classify(make_documents_df(spark, doc_rows)), doc_rows
    )
    assert {doc_id for doc_id, row in actual.items() if not row.kept} == {3000, 3001}


def test_vocabulary_includes_all_training_words(spark, classifier):
    texts = make_documents_df(spark, CLEAN_ROWS).select(fingerprint(), "text")
    training_rows = texts.join(classifier.trained_on.rows, "fingerprint").collect()
    vocabulary = {word for row in training_rows for word in row.text.split()}
    assert classifier.model.distinct_tokens == len(vocabulary) + 1 > 2000


def test_fit_uses_all_trusted_texts_of_high_resource_language(spark):
    trusted_rows = [(n, f"ka{n} ki{n}", "aa") for n in range(6000)]
    fitted = QualityClassifier.fit(make_documents_df(spark, trusted_rows))
    assert fitted.trained_on.count == len(trusted_rows)
    assert fitted.model.distinct_tokens == 2 * len(trusted_rows) + 1


def test_fit_does_not_deduplicate_texts_sharing_only_a_footer(spark):
    footer = make_prose("footer", length=20)
    trusted_rows = [
        (n, f"ka{n} {make_prose(n, length=40)} {footer}", "aa") for n in range(300)
    ]
    fitted = QualityClassifier.fit(make_documents_df(spark, trusted_rows))
    vocabulary = {word for _, text, _ in trusted_rows for word in text.split()}
    assert fitted.trained_on.count == len(trusted_rows)
    assert fitted.model.distinct_tokens == len(vocabulary) + 1


def test_near_duplicates_share_at_least_half_of_their_trigrams(spark, as_if_large):
    def make_pairs(n_unique, lang):
        """Yield rows for text pairs with ten shared trigrams and ``n_unique`` more in each text."""
        for n in range(20):
            for side in "ab":
                words = [
                    *(f"{side}{n}-{i}" for i in range(n_unique)),
                    *(f"{n}-{i}" for i in range(10)),
                ]
                yield n, " ".join(words), lang

    docs = make_documents_df(
        spark, [*make_pairs(2, None), *make_pairs(2, "aa"), *make_pairs(6, "bb")] * 2
    )
    counts_by_lang = select_representatives(docs).groupBy("lang").count()
    assert dict(counts_by_lang.collect()) == {None: 20, "aa": 20, "bb": 40}


def test_results_are_independent_of_block_size(spark, classifier):
    docs = make_documents_df(spark, ALL_ROWS)
    expected = collect_by_doc_id(classifier.classify(docs), ALL_ROWS)
    parallelism = spark.sparkContext.defaultParallelism
    with settings(spark, {BLOCK_BYTES_SETTING: str(200_000 // parallelism)}):
        assert collect_by_doc_id(classifier.classify(docs), ALL_ROWS) == expected
