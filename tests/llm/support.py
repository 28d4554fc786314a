"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "the ing wh ould ea sh ow th ly".split(),
    "de": "sch ung ei ch keit ü tz ver pf".split(),
    "ru": "ст ра но ко ли ени ов ть".split(),
}

# Edge cases: null and empty strings, whitespace, unusual scripts and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    " Two  words\n",
    "123 456 !!!",
    "no\xa0break\u2003spaces\x1cstay\x85inside",
    "ÉCOLE école İstanbul ΟΔΟΣ e\u0301 \u0301a",
    "日本語のテキスト。𝒳 😀\0 end",
    "a" * 3000,
    "word " * 2000,
]


def generate_prose(n_words: int, seed: int = 0, language: str = "en") -> str:
    """Generate sentences of synthetic words, some of which occur very frequently."""
    rng = random.Random(f"{language} {seed}")
    sentences = []
    while n_words > 0:
        sentence_length = min(n_words, rng.randint(4, 12))
        words = [
            "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 1, 2, 3, 4])))
            for _ in range(sentence_length)
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        n_words -= sentence_length
    return "".join(sentences).rstrip()


def make_edge_case_rows() -> list[tuple]:
    """(doc_id, text) with the odd texts, a very long one, null and tied ids and a repeated row."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, generate_prose(30_000, seed=-1)),
        (None, generate_prose(90, seed=-2)),
        (None, None),
        (50, generate_prose(90, seed=-3)),
        (50, generate_prose(90, seed=-4)),
        *[(2**62, generate_prose(90, seed=-5))] * 2,
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns to test for operator name collisions."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return df.select("*", *[lit("mine").alias(name) for name in extra_cols])


def make_labelled_df(spark: SparkSession, docs_per_lang: int = 30) -> DataFrame:
    """Build a DataFrame of documents labelled with ``lang``, where English is the most common."""
    texts = [
        (generate_prose(200, seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(docs_per_lang)
    ]
    texts += [
        (generate_prose(200, docs_per_lang), "en"),
        (None, "en"),
        ("unlabelled", None),
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string"
    ).coalesce(2)
