"""Queries that apply each operator to a full table, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, lit, sha2, size, transform

from riskloom.llm.bpe import ByteTokenizer, encode_and_decode
from riskloom.llm.class_model import fit_class_model, score_texts
from riskloom.llm.corpus import in_fold, read_table
from riskloom.llm.decontamination import find_leaks
from riskloom.llm.jaccard_join import find_duplicate_components
from riskloom.llm.language import fit_language_model, identify_languages
from riskloom.llm.secret_scan import (
    PATTERN_KINDS,
    fit_secret_model,
    generate_labelled_tokens,
    scan_secrets,
)
from riskloom.llm.substring_dedup import remove_repeated_words
from riskloom.llm.suffix_dedup import remove_repeated_bytes
from riskloom.llm.toxicity import fit_toxicity_model, score_toxicity
from riskloom.llm.vector_search import quantise, top_inner_products


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing a benchmark item, with the item, its similarity and position."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, items).drop("text_hash")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(4, 2)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _format_spans(spans: Column) -> Column:
    parts = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(parts, ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern-based ones."""
    docs = read_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    return scan_secrets(docs, fit_secret_model(generate_labelled_tokens(docs))).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(_format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, ByteTokenizer(tokenizer_file)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word sequences seen earlier in the corpus and summarise the result per document."""
    deduplicated = remove_repeated_words(read_table(spark, data_dir, "documents"))
    digest = sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings occurring more than once and summarise the result per document."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under models fitted on 90% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(10, 0)
    model = fit_class_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def closest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return its top five matches by inner product in the full table."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate component."""
    components = find_duplicate_components(read_table(spark, data_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id")
