"""Helpers for building small corpora. All text here and in these tests is synthetic, including abusive examples."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_text(
    seed: object, n_words: int, syllables: str = "ka lo mi nu pe ra si to vu we xa yo"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with new tokens."""
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of ``texts`` with sequential ``doc_id`` values starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy string columns with the given names, plus one whose name needs quoting."""
    return df.withColumns(dict.fromkeys([*names, "odd.name"], lit("clutter")))


def collect_by_doc_id(df: DataFrame) -> dict[int, Row]:
    return {row.doc_id: row for row in df.collect()}
