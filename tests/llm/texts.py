"""Synthetic test documents: prose in invented languages, low-quality text and edge-case rows."""

import random

from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "aa": "ka ki ko ta ti to ma mi na nu".split(),
    "bb": "sch eur ler erz pfe und ber gle".split(),
    "cc": "жи до ра ну ле бы ст".split(),
}
# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    "score kept ids block shard slot size position record range rank component node count "
    "n_words matches result lines perplexity trained toxic term _rate _salt _right_doc_id"
).split()


def make_prose(seed, lang="aa", length=120):
    """Generate random sentences totalling `length` words, with longer words less frequent."""
    rng, sentences = random.Random(seed), []
    while length > 0:
        word_count = min(length, rng.randint(4, 12))
        syllable_counts = rng.choices([1, 2, 3, 5], [5, 3, 2, 1], k=word_count)
        words = [
            "".join(rng.choices(SYLLABLES[lang], k=count)) for count in syllable_counts
        ]
        sentences.append(" ".join(words).capitalize() + "." + rng.choice("   \n"))
        length -= word_count
    return "".join(sentences).strip()


def make_low_quality_texts(seed, lang="aa"):
    """Return four low-quality variants of the same prose, keyed by defect type."""
    words = make_prose(seed, lang).split()
    return {
        "symbols": " ".join(f"{word}$$$" for word in words),
        "shouting": " ".join(f"{word.upper()}!!" for word in words),
        "menu": " | ".join(words),
        "stutter": " ".join(word for word in words[:8] for _ in range(15)),
    }


EDGE_CASE_ROWS = [
    (9001, None, "aa"),
    (9002, "", None),
    (9003, " \t\r\n\v\f ", "aa"),
    (9004, "Ka", None),
    (9005, "12 + 34 = 46 ...", "bb"),
    (9006, "İ ǅ ẞ ÉÀ x y \x00 \x1c é ▁ � 😀 漢字 <s>\r\n\r\nend", "aa"),
    (9007, make_prose("long", length=30_000) + " " + "ki" * 20_000, "aa"),
    (-9008, make_prose("tie"), "aa"),
    (2**62, make_prose("tie"), "aa"),
    (9010, make_prose("repeated"), "aa"),
    (9010, make_prose("repeated"), "aa"),
    (None, make_prose("nameless"), "aa"),
]


def make_documents_df(spark, records):
    """Build a three-partition (doc_id, text, lang) DataFrame, adding conflicting column names."""
    docs_df = make_df(spark, DOCUMENT_SCHEMA, records).repartition(3, "doc_id")
    return docs_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def collect_by_doc_id(result_df, input_rows):
    """Collect rows into a dict keyed by doc_id, asserting one output row per input row."""
    actual = result_df.collect()
    assert sorted(str(row.doc_id) for row in actual) == sorted(
        str(row[0]) for row in input_rows
    )
    return {row.doc_id: row for row in actual}
