"""Data quality: quarantining bad and repeated movement rows, and the cleaned directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.text import clean_label
from cohortscope.plans.inputs import load
from cohortscope.session import new_run_dir
from cohortscope.sources import write_parquet_table


def movement_reason() -> F.Column:
    """The first rule a row breaks (NULL when valid), given a ``__known`` flag from the directory."""
    return (F.when(F.col("ano").isNull() | F.col("mes").isNull() | ~F.col("mes").between(1, 12), "bad_month")
            .when(F.col("saldo_movimentacao").isNull() | ~F.col("saldo_movimentacao").isin(-1, 1), "bad_balance")
            .when(F.col("cbo_2002").isNull(), "no_occupation")
            .when(F.col("__known").isNull(), "unknown_occupation"))


def classify_movements(movements: DataFrame, directory: DataFrame) -> DataFrame:
    """Movements with ``reason``: the first rule broken, or NULL for a valid row."""
    known = directory.select("cbo_2002").distinct().withColumn("__known", F.lit(True))
    return movements.join(known, "cbo_2002", "left").withColumn("reason", movement_reason()).drop("__known")


def deduplicate_records(valid: DataFrame) -> DataFrame:
    """One row per record_id with ``copies``, the number of copies received.

    first(struct) sorts the rows it gets. Copies are few, so sorting before the exchange as well would only hold
    a whole input split in each task; rows are dealt out by id first and sorted once, in the smaller parts after it.
    Only ids with over a thousandth of the rows, which would all meet in one task, collapse before the exchange.
    """
    cols = [c for c in valid.columns if c != "record_id"]
    frequent = [i for i in valid.stat.freqItems(["record_id"], 0.001).first()[0] or [] if i is not None]
    often = F.col("record_id").isNull() | F.col("record_id").isin(frequent)

    def collapsed(rows: DataFrame) -> DataFrame:
        return (rows.groupBy("record_id")
                .agg(F.count(F.lit(1)).alias("copies"), F.first(F.struct(*cols)).alias("__row"))
                .select("record_id", "__row.*", "copies"))

    return collapsed(valid.where(~often).repartition("record_id")).unionByName(collapsed(valid.where(often)))


def repeat_reports(deduplicated: DataFrame) -> DataFrame:
    """(record_id, 'repeat') once for every copy beyond the first."""
    return (deduplicated.where(F.col("copies") > 1)
            .select("record_id", F.explode(F.array_repeat(F.lit("repeat"), (F.col("copies") - 1).cast("int")))
                    .alias("reason")))


def movement_validation(movements: DataFrame, directory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantine, clean): reported rows with their reason, and one copy of each valid record.

    Invalid rows are reported once per copy. Valid rows sharing a record_id are copies; all
    but one are reported as 'repeat'. The clean table keeps the copy count.
    """
    rows = classify_movements(movements, directory)
    bad = rows.where(F.col("reason").isNotNull()).select("record_id", "reason")
    clean = deduplicate_records(rows.where(F.col("reason").isNull()).drop("reason"))
    return bad.unionByName(repeat_reports(clean)), clean


def movement_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean rows, then the quarantine table; return the quarantine rows.

    The clean table is written first and the repeat reports are read back from it, so the
    movement rows are shuffled once (for de-duplication) however the two outputs are used.
    """
    movements, directory = load(spark, data_dir, "job_movements", "occupation_directory")
    rows = classify_movements(movements, directory)
    run = new_run_dir(spark, "movement_validation")
    clean_path = write_parquet_table(deduplicate_records(rows.where(F.col("reason").isNull()).drop("reason")),
                                     run + "/clean")
    bad = rows.where(F.col("reason").isNotNull()).select("record_id", "reason")
    quarantine = bad.unionByName(repeat_reports(spark.read.parquet(clean_path)))
    return spark.read.parquet(write_parquet_table(quarantine, run + "/quarantine"))


def directory_clean_labels(directory: DataFrame) -> DataFrame:
    """Every column trimmed of Unicode whitespace and stripped of accents, then distinct rows."""
    return directory.select(*[clean_label(c).alias(c) for c in directory.columns]).distinct()


def directory_clean_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The occupation directory trimmed and de-accented, exact repeats removed."""
    (directory,) = load(spark, data_dir, "occupation_directory")
    return directory_clean_labels(directory)
