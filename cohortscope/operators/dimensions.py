"""Joins of fact rows to small dimension tables: directory labels and dictionary decoding.

The joins carry no hints: Spark broadcasts a dimension when its size in bytes allows it and
shuffles both sides otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIRECTORY_LABELS = [
    "descricao", "descricao_familia", "descricao_subgrupo",
    "descricao_subgrupo_principal", "descricao_grande_grupo",
]
MOVEMENT_TABLE_ID = "microdados_movimentacao"


def directory_label_sets(directory: DataFrame, prefix: str = "cbo_2002_") -> DataFrame:
    """Distinct (code, five labels) rows; a code with two label sets keeps both."""
    cols = [F.col("cbo_2002")] + [F.col(c).alias(prefix + c) for c in DIRECTORY_LABELS]
    return directory.select(*cols).distinct()


def join_directory_labels(facts: DataFrame, directory: DataFrame, prefix: str = "cbo_2002_") -> DataFrame:
    """Left-join the five directory labels on equal cbo_2002 (NULL or unknown code: NULL labels)."""
    labels = directory_label_sets(directory, prefix)
    return facts.join(labels, on="cbo_2002", how="left")


def dictionary_for(dictionary: DataFrame, column: str, table_id: str = MOVEMENT_TABLE_ID) -> DataFrame:
    """(code, label) rows of one coded column of one source table."""
    return dictionary.where((F.col("id_tabela") == table_id) & (F.col("nome_coluna") == column)).select(
        F.col("chave").alias("__code"), F.col("valor").alias("__label")
    )


def decode_column(facts: DataFrame, dictionary: DataFrame, column: str, label_col: str | None = None,
                  code: F.Column | None = None, table_id: str = MOVEMENT_TABLE_ID) -> DataFrame:
    """Add the dictionary label of ``column`` as ``label_col`` (default: replace the column).

    Unknown codes give NULL; a code listed k times gives k rows. ``code`` overrides the
    expression matched against the dictionary keys (e.g. an integer rendered as text).
    """
    label_col = label_col or column
    codes = dictionary_for(dictionary, column, table_id)
    key = code if code is not None else F.col(column)
    joined = facts.join(codes, key == F.col("__code"), "left").drop("__code")
    if label_col == column:
        joined = joined.drop(column)
    return joined.withColumnRenamed("__label", label_col)


def decode_columns(facts: DataFrame, dictionary: DataFrame, columns: list[str],
                   table_id: str = MOVEMENT_TABLE_ID) -> DataFrame:
    """Replace each coded column by its label, one left join per column."""
    for c in columns:
        facts = decode_column(facts, dictionary, c, table_id=table_id)
    return facts
