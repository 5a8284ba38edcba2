"""Declared schemas of the input tables and of the tables the jobs write.

Codes are always strings; counts and sums are 64-bit; shares and fitted values are doubles.
"""

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


JOB_MOVEMENTS = _struct(
    ("record_id", L), ("ano", I), ("mes", I), ("id_uf", S), ("id_municipio", S),
    ("cbo_2002", S), ("categoria", S), ("grau_instrucao", S), ("idade", I), ("sexo", S),
    ("tipo_estabelecimento", S), ("tipo_movimentacao", S), ("saldo_movimentacao", L),
    ("salario_mensal", D), ("horas_contratuais", D), ("indicador_fora_prazo", I),
    ("declared_at", T.TimestampNTZType()),
)

CODE_DICTIONARY = _struct(
    ("id_tabela", S), ("nome_coluna", S), ("chave", S), ("cobertura_temporal", S), ("valor", S),
)

OCCUPATION_DIRECTORY = _struct(
    ("cbo_2002", S), ("descricao", S), ("familia", S), ("descricao_familia", S),
    ("subgrupo", S), ("descricao_subgrupo", S), ("subgrupo_principal", S),
    ("descricao_subgrupo_principal", S), ("grande_grupo", S), ("descricao_grande_grupo", S),
)

SOC_STRUCTURE = _struct(
    ("major_group", S), ("minor_group", S), ("broad_occupation", S),
    ("detailed_occupation", S), ("soc_title", S),
)

TASK_STATEMENTS = _struct(
    ("onet_soc_code", S), ("title", S), ("task_id", L), ("task", S), ("task_type", S),
    ("incumbents_responding", I), ("date_updated", S), ("domain_source", S),
)

TASK_USAGE = _struct(("task_name", S), ("pct", D))

TASK_MODES = _struct(
    ("task_name", S), ("feedback_loop", D), ("directive", D), ("task_iteration", D),
    ("validation", D), ("learning", D), ("filtered", D),
)

OCCUPATION_CROSSWALK = _struct(("cbo_subgroup", S), ("onet_code", S))

INPUT_TABLES = {
    "job_movements": JOB_MOVEMENTS,
    "code_dictionary": CODE_DICTIONARY,
    "occupation_directory": OCCUPATION_DIRECTORY,
    "soc_structure": SOC_STRUCTURE,
    "task_statements": TASK_STATEMENTS,
    "task_usage": TASK_USAGE,
    "task_modes": TASK_MODES,
    "occupation_crosswalk": OCCUPATION_CROSSWALK,
}

# Output of the cohort table; also the schema its CSV export is read back with.
COHORT_MEMBERSHIP = _struct(
    ("minor_group", S), ("pct_total", D), ("aug", D), ("aut", D), ("aug_aut_ratio", D),
    ("top_10", I), ("bottom_10", I), ("top_10_aut", I), ("top_10_aug", I), ("cat", S),
)

# The cohort series as written to CSV; the date is read as text and parsed leniently.
COHORT_SERIES_CSV = _struct(("date", S), ("cat", S), ("net_jobs", L))
