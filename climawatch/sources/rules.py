"""The rule table as a CSV file with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read threshold rules from a UTF-8 CSV file with a header line.

    Column names come from the header and types are inferred from the values,
    so integer bounds read as int. Empty fields read as null; messages are in
    double quotes with inner quotes doubled, and white space inside them is kept.
    """
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_rules_csv(rules: DataFrame, path: str) -> None:
    """Write a rule table as one CSV file with a header (nulls as empty fields)."""
    (
        rules.coalesce(1)
        .write.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quoteAll", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .mode("overwrite")
        .csv(path)
    )
