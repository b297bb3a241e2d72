"""Enrich transactions and accounts with fraud labels, currency details and country names."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_distinct,
    expr,
    lit,
    struct,
    upper,
)

from riskloom.operators.lookups import join_lookups
from riskloom.registry import job
from riskloom.sources.tables import Tables

# Case-insensitive string columns.
TRANSACTION_STRING_COLUMNS = (
    "currency",
    "state",
    "merchant_category",
    "merchant_country",
    "entry_method",
    "type",
    "source",
)
USER_STRING_COLUMNS = ("phone_country", "state", "country", "kyc")

# Country code types, highest priority first.
LETTER_CODES = ("code", "code3")
ALL_CODES = (*LETTER_CODES, "numcode", "phonecode")


@dataclass(frozen=True)
class CountryMatching:
    """Country lookup options. By default, only two- and three-letter codes are matched.

    ``numeric_codes`` also matches numeric and phone codes, which several countries may share.
    ``null_codes`` lets a null code match a country whose code is null, as a pandas merge does.
    Use it only to reproduce results that were computed that way.
    """

    numeric_codes: bool = False
    null_codes: bool = False


def get_fraudster_labels(tables: Tables) -> DataFrame:
    """Return the distinct non-null fraudster ``user_id`` values, with ``fraudster`` set to 1."""
    fraudsters = tables.fraudsters.where("user_id IS NOT NULL").distinct()
    return fraudsters.withColumn("fraudster", lit(1))


def with_fraud_label(
    df: DataFrame, tables: Tables, *user_lookups: DataFrame
) -> DataFrame:
    """Add the 0/1 ``fraudster`` label, joining any other ``user_id`` lookups in the same pass."""
    labelled = join_lookups(
        df, ["user_id"], get_fraudster_labels(tables), *user_lookups
    )
    return labelled.fillna({"fraudster": 0})


def with_user_fraud_label(users: DataFrame, tables: Tables) -> DataFrame:
    """Like ``with_fraud_label``, but for one row per user, so skew detection is not needed."""
    return users.join(get_fraudster_labels(tables), "user_id", "left").fillna(
        {"fraudster": 0}
    )


def exclude_fraudsters(users: DataFrame, tables: Tables) -> DataFrame:
    """Remove known fraudsters from a DataFrame with one row per user."""
    return users.join(get_fraudster_labels(tables), "user_id", "left_anti")


def with_currency(df: DataFrame, tables: Tables) -> DataFrame:
    """Add ``ccy``, ``exponent`` and ``is_crypto``. Case-sensitive, so call before uppercasing."""
    return join_lookups(
        df, ["currency"], tables.currencies.withColumn("currency", col("ccy"))
    )


def uppercase_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert string columns to uppercase without trimming whitespace."""
    return df.withColumns({name: upper(name) for name in columns})


def unpivot_country_codes(tables: Tables, code_kinds: Sequence[str]) -> DataFrame:
    """Unpivot countries into rows of ``code_kind`` with uppercase ``code`` and ``name``."""
    normalised = tables.countries.selectExpr(
        *(f"upper(string({c})) AS {c}" for c in ("name", *code_kinds))
    )
    return normalised.unpivot("name", list(code_kinds), "code_kind", "code")


def build_country_lookup(
    tables: Tables, matching: CountryMatching = CountryMatching()
) -> DataFrame:
    """Map each ``code`` to one ``name``, preferring letter codes and breaking ties by name."""
    code_kinds = ALL_CODES if matching.numeric_codes else LETTER_CODES
    valid_codes = unpivot_country_codes(tables, code_kinds).dropna(
        subset=["name"] if matching.null_codes else None
    )
    priority = "CASE code_kind WHEN 'numcode' THEN 1 WHEN 'phonecode' THEN 2 ELSE 0 END"
    return valid_codes.groupBy("code").agg(
        expr(f"min_by(name, struct({priority}, name)) AS name")
    )


def with_country_name(
    df: DataFrame,
    tables: Tables,
    code_col: str,
    output_col: str,
    matching: CountryMatching = CountryMatching(),
) -> DataFrame:
    """Set ``output_col`` to the country name for ``code_col``, using a case-insensitive lookup."""

    def build_join_key(code_expr: str) -> Column:
        # Wrapping the key in an array makes the join null-safe: two arrays holding null are equal.
        return (
            array(expr(code_expr)) if matching.null_codes else expr(code_expr)
        ).alias("_code")

    lookup = build_country_lookup(tables, matching).select(
        build_join_key("code"), col("name").alias("_name")
    )
    joined = join_lookups(
        df.select("*", build_join_key(f"upper({code_col})")), ["_code"], lookup
    )
    return joined.drop("_code", output_col).withColumnRenamed("_name", output_col)


@job
def labelled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored transactions, unchanged, with fraud labels and currency details added."""
    tables = Tables(spark, data_dir)
    return with_currency(with_fraud_label(tables.transactions, tables), tables).select(
        *tables.transactions.columns, "fraudster", *tables.currencies.columns
    )


@job
def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled transactions with uppercase string columns and the merchant country name."""
    tables = Tables(spark, data_dir)
    enriched = with_currency(with_fraud_label(tables.transactions, tables), tables)
    with_country = with_country_name(
        enriched, tables, "merchant_country", "country_name"
    )
    return uppercase_columns(with_country, TRANSACTION_STRING_COLUMNS).select(
        *tables.transactions.columns, "fraudster", "is_crypto", "country_name"
    )


@job
def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with uppercase string columns and the country name."""
    tables = Tables(spark, data_dir)
    with_country = with_country_name(tables.users, tables, "country", "country_name")
    return uppercase_columns(with_country, USER_STRING_COLUMNS).select(
        *tables.users.columns, "country_name"
    )


@job
def country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all four code types into one code-to-name table, keeping nulls and duplicates."""
    return unpivot_country_codes(Tables(spark, data_dir), ALL_CODES).select(
        "code_kind", "code", "name"
    )


@job
def resolve_all_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each transaction's merchant country name from a letter, numeric or phone code.

    The highest-priority matching ``code_kind`` is used. ``candidates`` counts the distinct names
    matching the code across all code types, so a value above one indicates an ambiguous match.
    """
    tables = Tables(spark, data_dir)
    priority = array_position(lit(list(ALL_CODES)), col("code_kind"))
    lookup = (
        unpivot_country_codes(tables, ALL_CODES)
        .dropna()
        .groupBy("code")
        .agg(
            F.min(struct(priority, "code_kind", "name")).alias("best"),
            count_distinct("name").alias("names"),
        )
    )
    transactions = tables.transactions.withColumn("code", upper("merchant_country"))
    return join_lookups(transactions, ["code"], lookup).selectExpr(
        "id",
        "merchant_country",
        "best.code_kind",
        "best.name AS country_name",
        "int(coalesce(names, 0)) AS candidates",
    )


@job
def major_unit_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert amounts to major currency units, returning null if the exponent is unknown."""
    tables = Tables(spark, data_dir)
    return with_currency(tables.transactions, tables).selectExpr(
        "id",
        "currency",
        "amount",
        "exponent",
        "try_divide(amount, pow(10, exponent)) AS amount_major",
    )
