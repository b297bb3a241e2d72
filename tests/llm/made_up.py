"""Small test corpora. All texts, languages and insults are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from riskloom.session import create_small_dataframe

SYLLABLES = {
    "aa": "ka ki ku ta to na ni ma mo ra ri sa".split(),
    "bb": "sch ung keit ber ach ein lich tz pf ä ö ü".split(),
    "cc": "да но ли ст ра ко ве ни то пр ж щ".split(),
}

EDGE_CASE_TEXTS = [None, "", " \t\n\x0b\x0c\r", "one", "a b c\x1cd \x00", "😀 é İ 中文"]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score predicted lang_pred label draw held_out secrets token_ids decoded words features start"
    " size key item item_id anchor text_id text_hash digest node shard row word count kept x"
    " identity document vector block rank chars_before"
).split()


def words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def random_text(rng: random.Random, count: int, lang: str = "aa") -> str:
    return " ".join(words(rng, count, lang))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (name for name in CONFLICTING_COLUMNS if name not in df.columns)
    return df.selectExpr("*", *(f"'in the way' AS {name}" for name in extra_columns))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(id, text[, lang])`` rows, adding conflicting columns."""
    padded_rows = [(*row, None)[:3] for row in rows]
    docs = create_small_dataframe(
        spark, padded_rows, "doc_id long, text string, lang string"
    ).coalesce(3)
    metadata_columns = {
        "source": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    return with_conflicting_columns(docs.withColumns(metadata_columns))
