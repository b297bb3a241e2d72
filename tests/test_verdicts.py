"""Validation errors in rejected files are reported without shuffling the valid lines."""

from riskloom.sources.declared import FRAUDSTERS, only
from riskloom.sources.validation import read_headers
from riskloom.sources.verdicts import FileValidationResults
from tests.support import configured, count_shuffled_rows


def test_error_reporting_shuffles_only_invalid_lines(spark):
    # The IDs and the single corrupt line are synthetic test data.
    lines_df = spark.range(1, 20_001).selectExpr(
        f"'{FRAUDSTERS}' AS table_name",
        "1L AS file_id",
        "id AS line_no",
        """CASE id WHEN 1 THEN 'USER_ID' WHEN 77 THEN 'no id'
           ELSE printf('00000000-0000-4000-8000-%012d', id) END AS line""",
    )
    schemas = only(FRAUDSTERS)
    stored_keys_df = lines_df.selectExpr("table_name", "file_id", "line AS key").limit(
        0
    )
    validation_results = FileValidationResults(
        lines_df, read_headers(lines_df, schemas), stored_keys_df, schemas
    )
    spark.sparkContext.addJobTag("faults")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        errors = (
            validation_results.faults()
            .select("line_no", "status", "rule", "line")
            .collect()
        )
    spark.sparkContext.removeJobTag("faults")
    assert errors == [(77, "bad_line", "type", "no id")]
    assert 0 < count_shuffled_rows(spark, "faults") < 1000
