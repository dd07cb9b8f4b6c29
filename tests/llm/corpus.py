"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from histmart.model import LONG, STRING, struct_type
from histmart.runtime import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    "no break em　wide \u0085 next\x1c sep",
    "Ünï çödé İß 漢字 🙂🙂 x\x00y é",
    "it's  we'll   '''s 123 4.5\r\n\r\n  end  ",
    "a" * 5000,
    "ab " * 3000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(
    rng: random.Random,
    word_count: int,
    stopwords: str = "the of and to a in is that it for",
) -> str:
    """Generate sentences of synthetic words, sampling about a third of the words from ``stopwords``."""
    stopword_list = stopwords.split()

    def generate_word() -> str:
        if rng.random() < 1 / 3:
            return rng.choices(
                stopword_list, [1 / rank for rank in range(1, len(stopword_list) + 1)]
            )[0]
        return "".join(
            rng.choice("bdfgklmnprstv") + rng.choice("aeiou")
            for _ in range(rng.randint(3, 4))
        )

    sentence_lengths = [
        min(12, word_count - offset) for offset in range(0, word_count, 12)
    ]
    return " ".join(
        " ".join(generate_word() for _ in range(length)).capitalize() + "."
        for length in sentence_lengths
    )


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows with ``num_partitions`` partitions."""
    return create_local_df(
        spark, rows, struct_type(doc_id=LONG, text=STRING)
    ).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with intermediate or output columns, plus one with a dotted name."""
    return df.selectExpr(
        "*",
        *(
            f"'extra' as `{name}`"
            for name in (*names, "_fields", "_found", "row", "a.b")
        ),
    )
