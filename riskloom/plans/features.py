"""Build the per-transaction table of labels and transaction, calendar and account features."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    isnotnull,
    lit,
    raise_error,
    try_multiply,
    when,
)

from riskloom.functions.times import (
    CALENDAR_FEATURES,
    calendar_features,
    whole_days_between,
)
from riskloom.ml.encoding import Inputs
from riskloom.operators.missing import count_nulls
from riskloom.operators.skew import repartition_if_small
from riskloom.plans.enrichment import (
    CountryMatching,
    uppercase_columns,
    with_country_name,
    with_currency,
    with_fraud_label,
)
from riskloom.registry import job
from riskloom.scratch import materialise
from riskloom.sources.results import ResultFolder
from riskloom.sources.tables import Tables

FEATURE_COLUMNS = {
    "id": "string",
    "user_id": "string",
    "fraudster": "int",
    "currency": "string",
    "transaction_state": "string",
    "type": "string",
    "source": "string",
    "entry_method": "string",
    "amount_usd": "bigint",
    "is_crypto": "boolean",
    "merchant_country": "string",
    **dict.fromkeys(CALENDAR_FEATURES, "int"),
    "has_email": "boolean",
    "phone_country": "string",
    "user_country": "string",
    "age": "int",
    "kyc": "string",
    "failed_sign_in_attempts": "int",
    "diff_in_days": "bigint",
}
FEATURE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FEATURE_COLUMNS.items()
)

# Joined and profiled, but too sparse, redundant or prone to target leakage to use as features.
CONTEXT_COLUMNS = (
    "merchant_category",
    "transaction_date",
    "account_id",
    "is_fraudster",
    "terms_version",
    "user_state",
    "created_date",
)

# Input features of the random forest fraud model.
MODEL_INPUTS = Inputs(
    numeric=("failed_sign_in_attempts", "age", "diff_in_days", "amount_usd"),
    categorical=(
        "currency",
        "transaction_state",
        "type",
        "source",
        "entry_method",
        "is_crypto",
        "merchant_country",
        "phone_country",
        "user_country",
        "kyc",
    ),
)

_STRING_COLUMNS = (
    "currency",
    "transaction_state",
    "type",
    "source",
    "entry_method",
    "phone_country",
    "kyc",
)


@dataclass(frozen=True)
class FeatureSettings:
    """Feature engineering settings. Ages use a fixed ``as_of_year`` for reproducible results."""

    as_of_year: int = 2020
    amount_factor: int = 100
    countries: CountryMatching = CountryMatching()

    def record_in(self, model: PipelineModel) -> None:
        """Store these settings on the model as the provenance of its training features."""
        model.stages[0].provenance = asdict(self)

    @classmethod
    def recorded_in(cls, model: PipelineModel | None) -> "FeatureSettings":
        """Return the settings required for a model's inputs, or the defaults if none are stored."""
        provenance = dict(model.stages[0].provenance) if model else {}
        return cls(
            countries=CountryMatching(**provenance.pop("countries", {})), **provenance
        )


def derive_numeric_features(settings: FeatureSettings) -> dict[str, Column]:
    """Return derived numeric feature expressions. ``created_date`` is the account sign-up date."""
    overflow_message = format_string(
        "the amount_usd of transaction %s is too large to scale", "id"
    )
    overflow_error = when(isnotnull("amount_usd"), raise_error(overflow_message))
    scaled_amount = try_multiply("amount_usd", lit(settings.amount_factor))
    return {
        "amount_usd": coalesce(scaled_amount, overflow_error),
        "age": settings.as_of_year - col("birth_year"),
        "diff_in_days": whole_days_between(
            col("created_date"), col("transaction_date")
        ),
    }


def build_joined_features(
    transactions: DataFrame,
    tables: Tables,
    settings: FeatureSettings = FeatureSettings(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``keep``, feature and context columns for every transaction, retaining nulls."""
    df = uppercase_columns(
        _join_features_preserving_case(transactions, tables, settings), _STRING_COLUMNS
    )
    return df.selectExpr(*keep, *FEATURE_COLUMNS, *CONTEXT_COLUMNS)


def _join_features_preserving_case(
    transactions: DataFrame, tables: Tables, settings: FeatureSettings
) -> DataFrame:
    matching = settings.countries
    accounts = tables.users.withColumnsRenamed(
        {"id": "account_id", "state": "user_state"}
    )
    df = repartition_if_small(transactions, "id").withColumnsRenamed(
        {"state": "transaction_state", "created_date": "transaction_date"}
    )
    df = with_fraud_label(df, tables, accounts.withColumn("user_id", col("account_id")))
    df = with_currency(df, tables)
    df = with_country_name(df, tables, "merchant_country", "merchant_country", matching)
    df = with_country_name(df, tables, "country", "user_country", matching)
    return df.withColumns(
        calendar_features("transaction_date") | derive_numeric_features(settings)
    )


def filter_complete_rows(joined: DataFrame, mark_as: str | None = None) -> DataFrame:
    """Drop the context columns, then drop rows that contain any null.

    If ``mark_as`` is set, keep all rows and flag the complete ones in a column of that name.
    """
    df = joined.drop(*CONTEXT_COLUMNS)
    if mark_as is None:
        return df.dropna()
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in df.columns)
    return df.withColumn(mark_as, expr(is_complete))


def feature_rows(
    tables: Tables,
    settings: FeatureSettings = FeatureSettings(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return complete feature rows for stored transactions, with ``keep`` context columns first.

    Spark recomputes a derived column to filter on it. To avoid this, null checks run on strings
    before uppercasing, and on the two source dates instead of the features derived from them.
    Transactions with a null merchant country are filtered out before the account join's shuffle,
    unless their amount must raise an overflow error.
    """
    required_cols = [
        name
        for name in FEATURE_COLUMNS
        if name not in (*CALENDAR_FEATURES, "diff_in_days")
    ]
    transactions = tables.transactions
    if not settings.countries.null_codes:
        scaled_amount = try_multiply("amount_usd", lit(settings.amount_factor))
        transactions = transactions.filter(
            isnotnull("merchant_country") | scaled_amount.isNull()
        )
    joined = _join_features_preserving_case(transactions, tables, settings)
    complete_rows = joined.dropna(
        subset=[*required_cols, "transaction_date", "created_date"]
    )
    return uppercase_columns(complete_rows, _STRING_COLUMNS).select(
        *keep, *FEATURE_COLUMNS
    )


def deduplicate_events(tables: Tables) -> DataFrame:
    """Deduplicate the event feed and materialise the result."""
    return materialise(tables.feed.distinct())


def event_features(
    events: DataFrame, tables: Tables, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Return IDs and model input features for every feed event, including rows with nulls."""
    joined = build_joined_features(events, tables, settings, keep=["event_id"])
    return joined.select("event_id", "id", "user_id", *MODEL_INPUTS.names)


def count_missing_values(
    tables: Tables, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Count nulls per joined column. Here ``id`` is the account ID, null if no account matches."""
    joined = build_joined_features(
        tables.transactions, tables, replace(settings, amount_factor=1)
    )
    return count_nulls(joined.drop("id").withColumnRenamed("account_id", "id"))


@job
def feature_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Return one feature row per complete transaction; write ``null_profile`` to explain drops."""
    tables = Tables(spark, data_dir)
    ResultFolder(spark, work_dir).write_table(
        "null_profile", count_missing_values(tables, settings)
    )
    return feature_rows(tables, settings)


@job
def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts for each joined column, before incomplete transactions are dropped."""
    return count_missing_values(Tables(spark, data_dir))
