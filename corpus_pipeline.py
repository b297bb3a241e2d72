"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Columns outside the ``documents`` schema are dropped, regardless of name. Nulls in ``doc_id``,
``source`` and ``n_chars`` are preserved, texts are never truncated, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from riskloom.llm.bpe import ByteTokenizer, encode_and_decode
from riskloom.llm.corpus import DOCUMENT_COLUMNS, read_table
from riskloom.llm.decontamination import find_leaks
from riskloom.llm.execution import store
from riskloom.llm.jaccard_join import find_duplicate_components, text_digest
from riskloom.llm.language import fit_language_model, has_letter, identify_languages
from riskloom.llm.secret_scan import (
    fit_secret_model,
    generate_labelled_tokens,
    redact_secrets,
)
from riskloom.operators.lookups import drop_matching

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language has a probability of at least 0.5.

    The model is trained on rows with a ``lang`` label and applied to every row, including
    duplicates. Null texts and texts with no letters are dropped. If the model learns no languages,
    all other texts are kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter(col("text")))
    accepted_df = identify_languages(docs, model).filter(
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return accepted_df.select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate cluster.

    Null and empty texts never match other documents, so they are kept once per id.
    """
    doc_key = struct(col("doc_id"), col("digest")).alias("identity")
    canonical_keys_df = (
        find_duplicate_components(docs).filter("is_first").select(doc_key)
    )
    deduplicated_df = (
        docs.select(*DOCUMENT_COLUMNS, text_digest().alias("digest"))
        .groupBy(doc_key)
        .agg(F.max(struct(*DOCUMENT_COLUMNS)).alias("document"))
    )
    return deduplicated_df.join(
        canonical_keys_df.distinct(), "identity", "left_semi"
    ).select("document.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a ``benchmark`` item. Null and empty texts are kept."""
    leaks_df = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    leaked_keys_df = store(
        leaks_df.select(struct("doc_id", "text_hash").alias("identity")).distinct()
    )
    doc_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("identity")
    clean_df = drop_matching(
        docs.select(*DOCUMENT_COLUMNS, doc_key), ["identity"], leaked_keys_df
    )
    return clean_df.select(*DOCUMENT_COLUMNS)


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each text and adjust ``n_chars`` accordingly. Null texts stay null."""
    docs = docs.select(*DOCUMENT_COLUMNS, length("text").alias("chars_before"))
    redacted_df = redact_secrets(docs, fit_secret_model(generate_labelled_tokens(docs)))
    length_delta = zeroifnull(length("text") - col("chars_before"))
    return redacted_df.withColumn("n_chars", col("n_chars") + length_delta).select(
        *DOCUMENT_COLUMNS
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag.

    A null text is treated as empty and produces no tokens.
    """
    return encode_and_decode(docs.select(*DOCUMENT_COLUMNS), ByteTokenizer()).select(
        *(name for name in DOCUMENT_COLUMNS if name != "text"),
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", blank_out_secrets),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
