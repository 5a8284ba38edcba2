"""The aggregated, labelled movement extract and the per-row decoded movements.

Aggregation happens before any join: the seven-key partial aggregate collapses the fact
table map-side (one hot occupation code only makes one large partial sum), and the five
label joins then run on the much smaller aggregate against broadcast dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.operators.dimensions import (DIRECTORY_LABELS, decode_column, decode_columns,
                                              join_directory_labels)
from cohortscope.plans.inputs import load
from cohortscope.sources import read_table
from cohortscope.sources.published import publish

GROUP_KEYS = ["ano", "mes", "cbo_2002", "categoria", "grau_instrucao", "tipo_estabelecimento", "tipo_movimentacao"]
CODED = ["categoria", "grau_instrucao", "tipo_estabelecimento", "tipo_movimentacao"]
EXTRACT_COLUMNS = (["ano", "mes", "saldo_movimentacao", "cbo_2002"]
                   + ["cbo_2002_" + c for c in DIRECTORY_LABELS] + CODED)


def aggregate_movements(movements: DataFrame) -> DataFrame:
    """Sum net movements by the seven keys; NULL keys are groups, an all-NULL sum stays NULL."""
    return movements.groupBy(*GROUP_KEYS).agg(F.sum("saldo_movimentacao").alias("saldo_movimentacao"))


def label_extract(groups: DataFrame, directory: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add directory labels and replace the four codes by their dictionary labels."""
    labelled = join_directory_labels(groups, directory)
    return decode_columns(labelled, dictionary, CODED).select(*EXTRACT_COLUMNS)


def movement_extract(movements: DataFrame, directory: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Movements aggregated by month, occupation and four coded attributes, then labelled."""
    return label_extract(aggregate_movements(movements), directory, dictionary)


def limited_extract(extract: DataFrame, k: int = 1000) -> DataFrame:
    """A quick-refresh slice: at most k rows of the extract, which rows being unspecified."""
    return extract.limit(k)


def decode_movements(movements: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every movement row with the dictionary label of each of its six coded attributes."""
    out = movements.select("record_id", "ano", "mes", "cbo_2002", "saldo_movimentacao", "declared_at",
                           "categoria", "grau_instrucao", "sexo", "tipo_estabelecimento",
                           "tipo_movimentacao", "indicador_fora_prazo")
    for c in ["categoria", "grau_instrucao", "sexo", "tipo_estabelecimento", "tipo_movimentacao"]:
        out = decode_column(out, dictionary, c, label_col=c + "_label")
    out = decode_column(out, dictionary, "indicador_fora_prazo", label_col="indicador_fora_prazo_label",
                        code=F.col("indicador_fora_prazo").cast("string"))
    return out.select("record_id", "ano", "mes", "cbo_2002", "saldo_movimentacao", "declared_at",
                      "categoria_label", "grau_instrucao_label", "sexo_label", "tipo_estabelecimento_label",
                      "tipo_movimentacao_label", "indicador_fora_prazo_label")


def extract_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    movements, directory, dictionary = load(spark, data_dir, "job_movements", "occupation_directory", "code_dictionary")
    return movement_extract(movements, directory, dictionary)


def movement_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the extract and publish it as ``movement_extract``, replacing the one before."""
    return publish(extract_from_dir(spark, data_dir), "movement_extract")


def limited_extract_job(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """At most k rows of the extract for a quick refresh."""
    return limited_extract(extract_from_dir(spark, data_dir), k)


def decode_movements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every movement with the labels of its six coded attributes."""
    movements, dictionary = load(spark, data_dir, "job_movements", "code_dictionary")
    return decode_movements(movements, dictionary)


def approx_distinct_occupations(movements: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct occupations and municipalities per month.

    ``rsd`` 0.01 keeps the estimate well inside a 5% relative error while each partial
    sketch stays a few kilobytes, so the per-month merge is cheap at any scale.
    """
    return (movements.where(F.col("ano").isNotNull() & F.col("mes").isNotNull())
            .groupBy("ano", "mes")
            .agg(F.approx_count_distinct("cbo_2002", rsd).cast("double").alias("n_occupations"),
                 F.approx_count_distinct("id_municipio", rsd).cast("double").alias("n_municipalities")))


def approx_distinct_occupations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct occupations and municipalities per month (HyperLogLog++)."""
    (movements,) = load(spark, data_dir, "job_movements")
    return approx_distinct_occupations(movements)


def register_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Register every input table of ``data_dir`` as a temp view under its own name."""
    from cohortscope.schemas import INPUT_TABLES

    for name in INPUT_TABLES:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return list(INPUT_TABLES)


def sql_extract(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a stored SQL query over the input tables registered as views (the refresh path).

    Spark plans the text with the same optimizer as the DataFrame jobs, so filters and column
    pruning still reach the Parquet scans.
    """
    register_tables(spark, data_dir)
    return spark.sql(statement)
