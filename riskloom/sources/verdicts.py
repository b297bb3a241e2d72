"""Accept or reject each delivered file as a whole, and report the errors in rejected files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, concat_ws, count, lit, struct

from riskloom.operators.claims import find_rejected_claimants
from riskloom.operators.lookups import (
    drop_matching,
    join_lookups,
    keep_matching,
    split_by_bloom_filter,
)
from riskloom.scratch import materialise
from riskloom.sources.declared import TableSpecs
from riskloom.sources.validation import FILE_KEY, validate_lines, key_column_name

LOADED = "loaded"
BAD_HEADER = "bad_header"
BAD_LINE = "bad_line"
REPEATED_KEY = "repeated_key"

FAULTS_SCHEMA = (
    "table_name string, file_id bigint, status string, line_no bigint, column_name string,"
    " rule string, line string"
)

RECORD_KEY = ["table_name", "key"]

_VALIDATION_COLUMNS = [*FILE_KEY, "line_no", "key", "reason", "broken"]


def find_existing_keys(validated_lines: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Return incoming keys that are already stored. Small deliveries do not shuffle stored rows."""
    return stored_keys.select(*RECORD_KEY).join(
        validated_lines.select(*RECORD_KEY).distinct(), RECORD_KEY, "left_semi"
    )


class FileValidationResults:
    """Validation results for a set of files, including conflicts with ``stored_keys``.

    ``files`` holds each file's header metadata, its ``status``, and whether all of its rows were
    already stored (``stored_before``). ``checked`` holds the key and errors of each line. With
    ``keep_values`` it also holds the typed values, which uses more scratch space but avoids
    parsing them again.
    """

    def __init__(
        self,
        lines: DataFrame,
        headers: DataFrame,
        stored_keys: DataFrame,
        table_specs: TableSpecs,
        keep_values: bool = False,
    ):
        self._lines = lines
        self._headers = headers
        self._declared = table_specs
        validated_lines = validate_lines(lines, headers, table_specs).drop(
            "line", "fault", "column_name"
        )
        self.checked = materialise(
            validated_lines
            if keep_values
            else validated_lines.select(*_VALIDATION_COLUMNS)
        )
        self._doubtful = materialise(self._doubtful_lines(stored_keys))
        files = materialise(self._by_content(stored_keys))
        self._uses = materialise(
            keep_matching(
                self._disputed_lines(), FILE_KEY, files.filter("status IS NULL")
            )
            .groupBy(*FILE_KEY, "key", "is_stored")
            .agg(count("*").alias("lines"), F.min("line_no").alias("first_line_no"))
        )
        rejected_files = self._refused().withColumn("refusal", lit(REPEATED_KEY))
        status = coalesce("status", "refusal", lit(LOADED))
        self.files = materialise(
            files.join(rejected_files, FILE_KEY, "left").withColumn("status", status)
        )

    def faults(self) -> DataFrame:
        """Return every error that caused a rejection, with the offending line.

        Few lines have errors, so a Bloom filter keeps the text of the rest out of the shuffle.
        """
        header_errors = self._headers.selectExpr(
            *FILE_KEY,
            f"'{BAD_HEADER}' AS status",
            "header_no AS line_no",
            "explode(missing) AS column_name",
            "'missing_column' AS rule",
        )
        malformed_line_sql = "array(struct('*' AS column_name, reason AS rule))"
        violations_sql = (
            f"inline(IF(reason = 'malformed', {malformed_line_sql}, broken))"
        )
        line_errors = self._doubtful.selectExpr(
            *FILE_KEY, f"'{BAD_LINE}'", "line_no", violations_sql
        )
        repeated_key_reason = lit(REPEATED_KEY)
        key_errors = self._repeating_lines().select(
            *FILE_KEY,
            repeated_key_reason.alias("status"),
            "line_no",
            key_column_name(self._declared),
            repeated_key_reason,
        )
        errors = materialise(header_errors.union(line_errors).union(key_errors))
        join_keys = [*FILE_KEY, "line_no"]
        candidate_lines, _ = split_by_bloom_filter(self._lines, join_keys, errors)
        return errors.join(candidate_lines, join_keys)

    def _doubtful_lines(self, stored_keys: DataFrame) -> DataFrame:
        """Return lines with an error or a key conflict. No other line affects a file's status."""
        conflicting_keys = materialise(self._disputed_keys(stored_keys))
        validated_lines = self.checked.select(*_VALIDATION_COLUMNS).filter(
            "reason IS NOT NULL OR key IS NOT NULL"
        )
        flagged_lines = join_lookups(validated_lines, RECORD_KEY, conflicting_keys)
        return flagged_lines.filter("reason IS NOT NULL OR is_stored IS NOT NULL")

    def _disputed_lines(self) -> DataFrame:
        return self._doubtful.filter("is_stored IS NOT NULL")

    def _by_content(self, stored_keys: DataFrame) -> DataFrame:
        """Return each file's ``status``, leaving it null if it depends on key conflicts."""
        bad_line_counts = self._doubtful.groupBy(*FILE_KEY).agg(
            count("reason").alias("bad_lines")
        )
        stored_row_counts = stored_keys.groupBy(*FILE_KEY).agg(
            count("*").alias("stored_rows")
        )
        return (
            self._headers.join(bad_line_counts, FILE_KEY, "left")
            .join(stored_row_counts, FILE_KEY, "left")
            .selectExpr(
                *self._headers.columns,
                "stored_rows <=> data_lines AS stored_before",
                f"""CASE WHEN NOT usable THEN '{BAD_HEADER}'
                         WHEN bad_lines > 0 THEN '{BAD_LINE}'
                         WHEN stored_before THEN '{LOADED}' END AS status""",
            )
        )

    def _disputed_keys(self, stored_keys: DataFrame) -> DataFrame:
        """Return keys that are duplicated or already stored. No other key can cause a rejection."""
        incoming_keys = self.checked.filter("key IS NOT NULL").selectExpr(
            *RECORD_KEY, "false AS is_stored"
        )
        return (
            incoming_keys.union(
                find_existing_keys(self.checked, stored_keys).selectExpr(
                    *RECORD_KEY, "true"
                )
            )
            .groupBy(*RECORD_KEY)
            .agg(count("*").alias("uses"), bool_or("is_stored").alias("is_stored"))
            .filter("uses > 1")
            .drop("uses")
        )

    def _refused(self) -> DataFrame:
        files_with_duplicates = (
            self._uses.filter("lines > 1 OR is_stored").select(*FILE_KEY).distinct()
        )
        claims = drop_matching(self._uses, FILE_KEY, files_with_duplicates).select(
            struct(*FILE_KEY).alias("claimant"),
            concat_ws(":", *RECORD_KEY).alias("item"),
        )
        return files_with_duplicates.unionByName(
            find_rejected_claimants(claims).select("claimant.*")
        )

    def _repeating_lines(self) -> DataFrame:
        """Return lines whose key appears earlier in their file or in a previously loaded file."""
        loaded_files = self.files.filter(col("status") == LOADED)
        loaded_keys = keep_matching(self._uses, FILE_KEY, loaded_files).selectExpr(
            *RECORD_KEY, "file_id AS holder"
        )
        rejected_file_keys = materialise(
            drop_matching(self._uses, FILE_KEY, loaded_files)
            .join(loaded_keys, RECORD_KEY, "left")
            .selectExpr(
                *FILE_KEY,
                "key",
                "first_line_no",
                "is_stored OR holder < file_id AS is_held",
            )
        )
        conflicting_lines = join_lookups(
            self._disputed_lines(), [*FILE_KEY, "key"], rejected_file_keys
        )
        return conflicting_lines.filter("is_held OR line_no > first_line_no")
