"""Plain SQL statements of what the relational jobs return, for checking them in tests.

Each statement runs over the input tables registered as views under their own names and
states a job's result independently of the DataFrame code. Text cleaning is written with
SQL built-ins: whitespace is every character Python's str.isspace accepts, and accent
removal is strip_accents plus the compatibility characters the NFKD step also rewrites
(ordinal indicators and the fi / fl ligatures).
"""

from __future__ import annotations

# Leading or trailing runs of Python whitespace, in RE2 syntax.
_WS = r"'^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\pZ]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\pZ]+$'"


def _strip_accents(x: str) -> str:
    return (f"strip_accents(replace(replace(replace(replace({x}, 'º', 'o'), 'ª', 'a'), 'ﬁ', 'fi'), 'ﬂ', 'fl'))")


def _trim(x: str) -> str:
    return f"regexp_replace({x}, {_WS}, '', 'g')"


def _clean(x: str) -> str:
    return _strip_accents(_trim(x))


EXTRACT = """
extract_groups AS (
  SELECT ano, mes, cbo_2002, categoria, grau_instrucao, tipo_estabelecimento, tipo_movimentacao,
         CAST(SUM(saldo_movimentacao) AS BIGINT) AS saldo_movimentacao
  FROM job_movements GROUP BY ALL),
dir AS (SELECT DISTINCT cbo_2002, descricao, descricao_familia, descricao_subgrupo,
               descricao_subgrupo_principal, descricao_grande_grupo FROM occupation_directory),
dict AS (SELECT nome_coluna, chave, valor FROM code_dictionary WHERE id_tabela = 'microdados_movimentacao'),
ex AS (
  SELECT g.ano, g.mes, g.saldo_movimentacao, g.cbo_2002,
         dir.descricao AS cbo_2002_descricao, dir.descricao_familia AS cbo_2002_descricao_familia,
         dir.descricao_subgrupo AS cbo_2002_descricao_subgrupo,
         dir.descricao_subgrupo_principal AS cbo_2002_descricao_subgrupo_principal,
         dir.descricao_grande_grupo AS cbo_2002_descricao_grande_grupo,
         d1.valor AS categoria, d2.valor AS grau_instrucao, d3.valor AS tipo_estabelecimento,
         d4.valor AS tipo_movimentacao
  FROM extract_groups g
  LEFT JOIN dir ON dir.cbo_2002 = g.cbo_2002
  LEFT JOIN dict d1 ON d1.nome_coluna = 'categoria' AND d1.chave = g.categoria
  LEFT JOIN dict d2 ON d2.nome_coluna = 'grau_instrucao' AND d2.chave = g.grau_instrucao
  LEFT JOIN dict d3 ON d3.nome_coluna = 'tipo_estabelecimento' AND d3.chave = g.tipo_estabelecimento
  LEFT JOIN dict d4 ON d4.nome_coluna = 'tipo_movimentacao' AND d4.chave = g.tipo_movimentacao)
"""

TASKS = f"""
stmt AS (SELECT substr(onet_soc_code, 1, 2) AS major_group, substr(onet_soc_code, 1, 4) AS minor_group, title,
                {_trim('lower(task)')} AS task FROM task_statements),
lookup AS (SELECT substr(minor_group, 1, 4) AS minor_group, soc_title AS major_title
           FROM soc_structure WHERE minor_group IS NOT NULL),
joined AS (
  SELECT s.major_group, s.minor_group, l.major_title, s.title, s.task, u.pct,
         m.feedback_loop, m.directive, m.task_iteration, m.validation, m.learning
  FROM stmt s LEFT JOIN lookup l ON l.minor_group = s.minor_group
  JOIN task_usage u ON u.task_name = s.task
  LEFT JOIN task_modes m ON m.task_name = s.task),
owners AS (SELECT task, COUNT(DISTINCT title) AS n_occ FROM joined GROUP BY task),
weighted AS (SELECT j.*, o.n_occ, j.pct / o.n_occ AS w FROM joined j JOIN owners o ON o.task = j.task),
total AS (SELECT SUM(w) AS tw FROM weighted),
te AS (
  SELECT major_group, minor_group, major_title, title, task, CAST(n_occ AS BIGINT) AS n_occ,
         100.0 * w / tw AS pct_total,
         (feedback_loop + directive + task_iteration) * pct AS aut,
         (learning + validation) * (100.0 * w / tw) AS aug
  FROM weighted, total)
"""

GROUPS = """
grp AS (SELECT minor_group, COALESCE(SUM(pct_total), 0) AS pct_total, COALESCE(SUM(aug), 0) AS aug,
               COALESCE(SUM(aut), 0) AS aut FROM te GROUP BY minor_group),
ranked AS (
  SELECT *, CASE WHEN aut <> 0 THEN aug / aut WHEN aug > 0 THEN 'inf'::DOUBLE WHEN aug < 0 THEN '-inf'::DOUBLE END
              AS aug_aut_ratio,
         row_number() OVER (ORDER BY pct_total DESC, minor_group) AS r_top,
         row_number() OVER (ORDER BY pct_total ASC, minor_group) AS r_bottom,
         row_number() OVER (ORDER BY aut DESC, minor_group) AS r_aut,
         row_number() OVER (ORDER BY aug DESC, minor_group) AS r_aug
  FROM grp),
ge AS (
  SELECT minor_group, pct_total, aug, aut, aug_aut_ratio, CAST(r_top <= 10 AS INT) AS top_10,
         CAST(r_bottom <= 10 AS INT) AS bottom_10, CAST(r_aut <= 10 AS INT) AS top_10_aut,
         CAST(r_aug <= 10 AS INT) AS top_10_aug
  FROM ranked),
coh AS (
  SELECT *, 'top_10' AS cat FROM ge WHERE top_10 = 1
  UNION ALL SELECT *, 'bottom_10' FROM ge WHERE bottom_10 = 1
  UNION ALL SELECT *, 'top_10_aug' FROM ge WHERE top_10_aug = 1
  UNION ALL SELECT *, 'top_10_aut' FROM ge WHERE top_10_aut = 1)
"""

FLOWS = f"""
fl AS (
  SELECT ano AS year, mes AS month, {_clean('cbo_2002_descricao_subgrupo_principal')} AS cbo_subgroup,
         {_clean('cbo_2002_descricao_grande_grupo')} AS cbo_group,
         CAST(COALESCE(SUM(saldo_movimentacao), 0) AS BIGINT) AS net_jobs
  FROM ex WHERE cbo_2002_descricao_subgrupo_principal IS NOT NULL
  GROUP BY ano, mes, cbo_2002_descricao_subgrupo_principal, cbo_2002_descricao_grande_grupo),
xw AS (SELECT {_strip_accents('cbo_subgroup')} AS label, onet_code FROM occupation_crosswalk),
vfl AS (SELECT make_date(year, month, 1) AS date, * FROM fl WHERE year IS NOT NULL AND month BETWEEN 1 AND 12)
"""

COHORT_SERIES = f"""
series AS (
  SELECT v.date, c.cat, CAST(SUM(v.net_jobs) AS BIGINT) AS net_jobs
  FROM vfl v JOIN xw ON xw.label = v.cbo_subgroup JOIN coh c ON c.minor_group = xw.onet_code
  GROUP BY v.date, c.cat)
"""

FAMILY_PANEL = """
panel AS (
  SELECT substr(cbo_2002, 1, 4) AS familia, make_date(ano, mes, 1) AS date,
         CAST(SUM(saldo_movimentacao) AS BIGINT) AS net_jobs, CAST(COUNT(*) AS BIGINT) AS n_rows
  FROM job_movements
  WHERE ano IS NOT NULL AND mes BETWEEN 1 AND 12 AND cbo_2002 IS NOT NULL AND saldo_movimentacao IS NOT NULL
  GROUP BY 1, 2),
grid AS (
  SELECT familia, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH)) AS DATE) AS date
  FROM panel GROUP BY familia),
reg AS (SELECT g.familia, g.date, p.net_jobs FROM grid g LEFT JOIN panel p USING (familia, date))
"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip() for p in parts) + "\n"


MOVEMENT_EXTRACT_SQL = _with(EXTRACT) + "SELECT * FROM ex"

HIERARCHY_LOOKUP_SQL = ("SELECT substr(minor_group, 1, 4) AS minor_group, soc_title AS major_title "
                        "FROM soc_structure WHERE minor_group IS NOT NULL")

TASK_EXPOSURE_SQL = _with(TASKS) + "SELECT * FROM te"

TASK_EXPOSURE_CHECKS_SQL = _with(TASKS) + """
SELECT 'major_title_present' AS check_name, CAST(COUNT(*) FILTER (WHERE major_title IS NULL) AS DOUBLE) AS observed,
       COUNT(*) FILTER (WHERE major_title IS NULL) = 0 AS passed FROM te
UNION ALL
SELECT 'n_occ_positive', CAST(COUNT(*) FILTER (WHERE n_occ IS NULL OR n_occ = 0) AS DOUBLE),
       COUNT(*) FILTER (WHERE n_occ IS NULL OR n_occ = 0) = 0 FROM te
UNION ALL
SELECT 'pct_total_sums_to_100', COALESCE(SUM(pct_total), 0), abs(COALESCE(SUM(pct_total), 0) - 100) <= 1e-7 FROM te
"""

TASK_EXPOSURE_COUNTS_SQL = _with(TASKS) + """
SELECT CAST(COUNT(DISTINCT task) + MAX(CAST(task IS NULL AS INT)) AS BIGINT) AS n_tasks,
       CAST(COUNT(DISTINCT minor_group) + MAX(CAST(minor_group IS NULL AS INT)) AS BIGINT) AS n_minor_groups,
       CAST(COUNT(DISTINCT major_group) + MAX(CAST(major_group IS NULL AS INT)) AS BIGINT) AS n_major_groups
FROM te
"""

GROUP_EXPOSURE_SQL = _with(TASKS, GROUPS) + "SELECT * FROM ge"

GROUP_EXPOSURE_RANKS_SQL = _with(TASKS, GROUPS) + """
SELECT minor_group, CAST(r_top AS INT) AS rank_pct_desc, CAST(r_bottom AS INT) AS rank_pct_asc,
       CAST(r_aut AS INT) AS rank_aut_desc, CAST(r_aug AS INT) AS rank_aug_desc FROM ranked
"""

COHORT_MEMBERSHIP_SQL = _with(TASKS, GROUPS) + "SELECT * FROM coh"

MONTHLY_NET_FLOWS_SQL = _with(EXTRACT, FLOWS) + "SELECT year, month, cbo_subgroup, cbo_group, net_jobs FROM fl"

COHORT_TIME_SERIES_SQL = _with(EXTRACT, FLOWS, TASKS, GROUPS, COHORT_SERIES) + "SELECT * FROM series"

MINOR_GROUP_TIME_SERIES_SQL = _with(EXTRACT, FLOWS) + """
SELECT v.date, xw.onet_code AS minor_group, CAST(SUM(v.net_jobs) AS BIGINT) AS net_jobs,
       CAST(COUNT(DISTINCT v.cbo_subgroup) AS BIGINT) AS n_labels
FROM vfl v JOIN xw ON xw.label = v.cbo_subgroup GROUP BY 1, 2
"""

CROSSWALK_COVERAGE_SQL = _with(EXTRACT, FLOWS, TASKS, GROUPS) + """
, reach AS (SELECT xw.label, bool_or(c.minor_group IS NOT NULL) AS reached
           FROM xw LEFT JOIN (SELECT DISTINCT minor_group FROM coh) c ON c.minor_group = xw.onet_code
           GROUP BY xw.label)
SELECT v.year, v.month, CAST(SUM(v.net_jobs) AS BIGINT) AS total_net_jobs,
       CAST(COALESCE(SUM(v.net_jobs) FILTER (WHERE r.label IS NULL), 0) AS BIGINT) AS unmatched_net_jobs,
       CAST(COALESCE(SUM(v.net_jobs) FILTER (WHERE r.label IS NOT NULL AND NOT r.reached), 0) AS BIGINT)
         AS no_cohort_net_jobs,
       CAST(COUNT(DISTINCT v.cbo_subgroup) FILTER (WHERE r.label IS NULL) AS BIGINT) AS n_unmatched_labels
FROM vfl v LEFT JOIN reach r ON r.label = v.cbo_subgroup
GROUP BY v.year, v.month
"""

DECODE_MOVEMENTS_SQL = """
WITH dict AS (SELECT nome_coluna, chave, valor FROM code_dictionary WHERE id_tabela = 'microdados_movimentacao')
SELECT m.record_id, m.ano, m.mes, m.cbo_2002, m.saldo_movimentacao, m.declared_at,
       d1.valor AS categoria_label, d2.valor AS grau_instrucao_label, d3.valor AS sexo_label,
       d4.valor AS tipo_estabelecimento_label, d5.valor AS tipo_movimentacao_label,
       d6.valor AS indicador_fora_prazo_label
FROM job_movements m
LEFT JOIN dict d1 ON d1.nome_coluna = 'categoria' AND d1.chave = m.categoria
LEFT JOIN dict d2 ON d2.nome_coluna = 'grau_instrucao' AND d2.chave = m.grau_instrucao
LEFT JOIN dict d3 ON d3.nome_coluna = 'sexo' AND d3.chave = m.sexo
LEFT JOIN dict d4 ON d4.nome_coluna = 'tipo_estabelecimento' AND d4.chave = m.tipo_estabelecimento
LEFT JOIN dict d5 ON d5.nome_coluna = 'tipo_movimentacao' AND d5.chave = m.tipo_movimentacao
LEFT JOIN dict d6 ON d6.nome_coluna = 'indicador_fora_prazo' AND d6.chave = CAST(m.indicador_fora_prazo AS VARCHAR)
"""

DIRECTORY_CLEAN_LABELS_SQL = "SELECT DISTINCT " + ", ".join(
    f"{_clean(c)} AS {c}" for c in ("cbo_2002", "descricao", "familia", "descricao_familia", "subgrupo",
                                    "descricao_subgrupo", "subgrupo_principal", "descricao_subgrupo_principal",
                                    "grande_grupo", "descricao_grande_grupo")) + " FROM occupation_directory"

MOVEMENT_VALIDATION_SQL = """
WITH known AS (SELECT DISTINCT cbo_2002 FROM occupation_directory),
checked AS (
  SELECT m.record_id,
         CASE WHEN m.ano IS NULL OR m.mes IS NULL OR m.mes NOT BETWEEN 1 AND 12 THEN 'bad_month'
              WHEN m.saldo_movimentacao IS NULL OR m.saldo_movimentacao NOT IN (-1, 1) THEN 'bad_balance'
              WHEN m.cbo_2002 IS NULL THEN 'no_occupation'
              WHEN k.cbo_2002 IS NULL THEN 'unknown_occupation' END AS reason
  FROM job_movements m LEFT JOIN known k ON k.cbo_2002 = m.cbo_2002),
valid AS (SELECT record_id, row_number() OVER (PARTITION BY record_id) AS copy FROM checked WHERE reason IS NULL)
SELECT record_id, reason FROM checked WHERE reason IS NOT NULL
UNION ALL SELECT record_id, 'repeat' FROM valid WHERE copy > 1
"""

STREAMING_MONTHLY_NET_FLOWS_SQL = """
SELECT ano, mes, cbo_2002, CAST(SUM(saldo_movimentacao) AS BIGINT) AS net_jobs, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(*) FILTER (WHERE indicador_fora_prazo = 1) AS BIGINT) AS late_rows
FROM job_movements GROUP BY ALL
"""

FAMILY_MONTHLY_PANEL_SQL = _with(FAMILY_PANEL) + "SELECT * FROM panel"

REGULARIZE_MONTHLY_SQL = _with(FAMILY_PANEL) + "SELECT * FROM reg"

INTERPOLATE_LINEAR_SQL = _with(FAMILY_PANEL) + """
, pos AS (SELECT *, datediff('month', min(date) OVER (PARTITION BY familia), date) AS p FROM reg),
nb AS (
  SELECT *,
    last_value(CAST(net_jobs AS DOUBLE) IGNORE NULLS) OVER (PARTITION BY familia ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v0,
    last_value(CASE WHEN net_jobs IS NOT NULL THEN p END IGNORE NULLS) OVER (PARTITION BY familia ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p0,
    first_value(CAST(net_jobs AS DOUBLE) IGNORE NULLS) OVER (PARTITION BY familia ORDER BY date
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS v1,
    first_value(CASE WHEN net_jobs IS NOT NULL THEN p END IGNORE NULLS) OVER (PARTITION BY familia ORDER BY date
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS p1
  FROM pos)
SELECT familia, date,
  CASE WHEN net_jobs IS NOT NULL THEN CAST(net_jobs AS DOUBLE) WHEN v0 IS NULL THEN NULL WHEN v1 IS NULL THEN v0
       ELSE v0 + (v1 - v0) * (p - p0) / (p1 - p0) END AS value
FROM nb
"""

DID_PANEL_SQL = _with(EXTRACT, FLOWS, TASKS, GROUPS, COHORT_SERIES) + """
SELECT date, cat, net_jobs, CAST(cat = 'top_10_aug' AS INT) AS treated, CAST(date >= DATE '2023-01-01' AS INT) AS post,
       CAST(cat = 'top_10_aug' AS INT) * CAST(date >= DATE '2023-01-01' AS INT) AS treated_post
FROM series WHERE date IS NOT NULL
"""

DID_PRE_TRENDS_SQL = _with(EXTRACT, FLOWS, TASKS, GROUPS, COHORT_SERIES) + """
SELECT date, CAST(cat = 'top_10_aug' AS INT) AS treated, AVG(net_jobs) AS mean_net_jobs,
       CAST(COUNT(*) AS BIGINT) AS n_units
FROM series WHERE date < DATE '2023-01-01' GROUP BY 1, 2
"""

# How each occupation reaches US minor groups, and their mean exposure.
OCCUPATIONS = f"""
xwo AS (SELECT {_strip_accents('cbo_subgroup')} AS label, onet_code FROM occupation_crosswalk),
codes AS (SELECT DISTINCT cbo_2002, {_clean('descricao_subgrupo_principal')} AS label FROM occupation_directory),
occ AS (
  SELECT cbo_2002, COUNT(minor_group) AS n_groups, AVG(pct_total) AS pct_total, AVG(aug) AS aug, AVG(aut) AS aut
  FROM (SELECT DISTINCT c.cbo_2002, g.minor_group, g.pct_total, g.aug, g.aut
        FROM codes c LEFT JOIN xwo ON xwo.label = c.label LEFT JOIN ge g ON g.minor_group = xwo.onet_code)
  GROUP BY cbo_2002)
"""

OCCUPATION_EXPOSURE_SQL = _with(TASKS, GROUPS, OCCUPATIONS) + "SELECT * FROM occ"

MUNICIPALITY_EXPOSURE_SQL = _with(TASKS, GROUPS, OCCUPATIONS) + """
, moved AS (SELECT *, make_date(ano, mes, 1) < DATE '2023-01-01' AS early, make_date(ano, mes, 1) AS date
          FROM job_movements WHERE ano IS NOT NULL AND mes BETWEEN 1 AND 12 AND saldo_movimentacao <> 0),
months AS (SELECT COUNT(DISTINCT date) FILTER (WHERE early) AS n_before,
                  COUNT(DISTINCT date) FILTER (WHERE NOT early) AS n_after FROM moved),
base AS (SELECT m.id_municipio AS town, COUNT(*) AS hirings, AVG(o.pct_total) AS pct_total, AVG(o.aug) AS aug, AVG(o.aut) AS aut
         FROM moved m JOIN occ o ON o.cbo_2002 = m.cbo_2002
         WHERE early AND saldo_movimentacao > 0 AND o.n_groups > 0 GROUP BY 1),
net AS (SELECT id_municipio, SUM(CASE WHEN early THEN saldo_movimentacao ELSE 0 END) AS b,
               SUM(CASE WHEN early THEN 0 ELSE saldo_movimentacao END) AS a FROM moved GROUP BY 1)
SELECT n.id_municipio, COALESCE(h.hirings, 0) AS base_hirings, h.pct_total, h.aug, h.aut,
       n.b / NULLIF(n_before, 0) AS net_jobs_before, n.a / NULLIF(n_after, 0) AS net_jobs_after
FROM net n CROSS JOIN months LEFT JOIN base h ON h.town IS NOT DISTINCT FROM n.id_municipio
"""

# Single movements of each cohort, once a cohort.
COHORT_MOVEMENTS = """
reach AS (SELECT DISTINCT c.cbo_2002, k.cat FROM codes c JOIN xwo ON xwo.label = c.label
          JOIN coh k ON k.minor_group = xwo.onet_code),
cm AS (SELECT m.*, r.cat, make_date(ano, mes, 1) AS date, sign(saldo_movimentacao) AS way
       FROM job_movements m JOIN reach r ON r.cbo_2002 = m.cbo_2002
       WHERE ano IS NOT NULL AND mes BETWEEN 1 AND 12 AND saldo_movimentacao <> 0)
"""

COHORT_CHANGE_BREAKDOWN_SQL = _with(TASKS, GROUPS, OCCUPATIONS, COHORT_MOVEMENTS) + """
, parts AS (""" + " UNION ALL ".join(
    f"SELECT cat, date, way, '{column}' AS attribute, {value} AS value FROM cm" for column, value in [
        ("idade", "CAST(CAST(floor(idade / 5) * 5 AS INT) AS VARCHAR)"), *[(c, c) for c in (
            "sexo", "grau_instrucao", "categoria", "tipo_estabelecimento", "tipo_movimentacao")]]) + """),
days AS (SELECT cat, NULLIF(COUNT(DISTINCT date) FILTER (WHERE date < DATE '2023-01-01'), 0) AS n_before,
                NULLIF(COUNT(DISTINCT date) FILTER (WHERE date >= DATE '2023-01-01'), 0) AS n_after FROM cm GROUP BY cat),
names AS (SELECT nome_coluna, chave, MIN(valor) AS label FROM code_dictionary
          WHERE id_tabela = 'microdados_movimentacao' GROUP BY ALL),
sums AS (SELECT cat, attribute, value, SUM(CASE WHEN date < DATE '2023-01-01' THEN way ELSE 0 END) AS b,
                SUM(CASE WHEN date < DATE '2023-01-01' THEN 0 ELSE way END) AS a FROM parts GROUP BY ALL)
SELECT s.cat, s.attribute, s.value, CASE WHEN s.attribute <> 'idade' THEN n.label END AS label,
       s.b / n_before AS net_before, s.a / n_after AS net_after, s.a / n_after - s.b / n_before AS change
FROM sums s JOIN days USING (cat) LEFT JOIN names n ON n.nome_coluna = s.attribute AND n.chave = s.value
"""
