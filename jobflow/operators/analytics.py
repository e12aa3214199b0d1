"""Dashboard analytics over the gold table.

Every query is one scan with partial (map-side) and final hash aggregation;
the overview computes all of its counts in a single ``agg`` instead of one
statement per count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobflow.functions.jobs import status_label
from jobflow.functions.timestamps import format_br_minutes, format_iso_utc
from jobflow.operators.ranking import global_row_number, top_rows
from jobflow.schemas import GOLD_COLUMNS, SIZE_CLASSES

SIZE_COUNT_NAMES = ["small_jobs", "medium_jobs", "large_jobs", "very_large_jobs"]


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def _size_counts() -> list[Column]:
    cat = F.col("categoria_tamanho_job")
    return [_count_if(cat == F.lit(c)).alias(n) for c, n in zip(SIZE_CLASSES, SIZE_COUNT_NAMES)]


def _success_pct() -> Column:
    ok = _count_if(F.col("processamento_sucesso") == F.lit(True))
    return F.try_divide(ok * F.lit(100.0), F.count(F.lit(1))).cast("double")


def _mean(c: str) -> Column:
    return F.avg(F.col(c)).cast("double")


def overview(gold: DataFrame) -> DataFrame:
    """Total jobs and jobs per size class; zeros on an empty table."""
    return gold.agg(F.count(F.lit(1)).alias("total_jobs"), *_size_counts())


def overview_kpis(gold: DataFrame) -> DataFrame:
    """Success percentage over all rows and mean duration over non-null ones."""
    return gold.agg(
        _success_pct().alias("success_pct"),
        _mean("duracao_processamento_minutos").alias("mean_duration_minutes"),
    )


def count_jobs(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("total_jobs"))


def count_succeeded(gold: DataFrame) -> DataFrame:
    """Rows whose status is exactly CONCLUIDO."""
    return gold.agg(_count_if(F.col("status_processamento") == F.lit("CONCLUIDO")).alias("succeeded_jobs"))


def count_by_size(gold: DataFrame) -> DataFrame:
    """Four rows, one per size class, 0 for an absent class."""
    o = overview(gold)
    pairs = ", ".join(f"'{c}', {n}" for c, n in zip(SIZE_CLASSES, SIZE_COUNT_NAMES))
    return o.selectExpr(f"stack(4, {pairs}) as (categoria_tamanho_job, jobs)")


def count_by_status(gold: DataFrame) -> DataFrame:
    return gold.groupBy("status_processamento").agg(F.count(F.lit(1)).alias("jobs"))


def jobs_per_workspace(gold: DataFrame) -> DataFrame:
    """Jobs per (workspace id, name) pair; a renamed workspace splits."""
    return gold.groupBy("id_workspace", "nome_workspace").agg(F.count(F.lit(1)).alias("total_jobs"))


def rank_order() -> list[Column]:
    """Job count descending, then workspace id and name ascending (byte
    order), nulls last."""
    return [
        F.col("total_jobs").desc(),
        F.col("id_workspace").asc_nulls_last(),
        F.col("nome_workspace").asc_nulls_last(),
    ]


def rank_workspaces(gold: DataFrame) -> DataFrame:
    """Every workspace group ranked by job count, ties by id then name."""
    ranked = global_row_number(jobs_per_workspace(gold), rank_order(), name="rank")
    return ranked.select("id_workspace", "nome_workspace", "total_jobs", F.col("rank").cast("int"))


def top_workspaces(gold: DataFrame, k: int = 5) -> DataFrame:
    """The first k groups of the ranking."""
    top = top_rows(jobs_per_workspace(gold), rank_order(), k, name="rank")
    return top.select(F.col("rank").cast("int"), "id_workspace", "nome_workspace", "total_jobs")


def jobs_created_per_day(gold: DataFrame) -> DataFrame:
    """Daily volume by creation date with successes and reruns needed."""
    return (
        gold.where(F.col("data_criacao").isNotNull())
        .groupBy(F.to_date("data_criacao").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            _count_if(F.col("processamento_sucesso") == F.lit(True)).alias("succeeded"),
            _count_if(F.col("necessita_reprocessamento") == F.lit(True)).alias("to_reprocess"),
        )
    )


def kpis_per_size_class(gold: DataFrame) -> DataFrame:
    return gold.groupBy("categoria_tamanho_job").agg(
        F.count(F.lit(1)).alias("jobs"),
        _success_pct().alias("success_pct"),
        _mean("duracao_processamento_minutos").alias("mean_duration_minutes"),
        _mean("tempo_por_contato_minutos").alias("mean_minutes_per_contact"),
    )


def workspace_kpis(gold: DataFrame) -> DataFrame:
    return gold.groupBy("id_workspace").agg(
        F.count(F.lit(1)).alias("jobs"),
        _count_if(F.col("processamento_sucesso") == F.lit(True)).alias("succeeded"),
        _count_if(F.col("necessita_reprocessamento") == F.lit(True)).alias("to_reprocess"),
        _success_pct().alias("success_pct"),
        _mean("duracao_processamento_minutos").alias("mean_duration_minutes"),
    )


def workspace_size_mix(gold: DataFrame) -> DataFrame:
    cat = F.col("categoria_tamanho_job")
    names = ["small", "medium", "large", "very_large"]
    return gold.groupBy("id_workspace").agg(
        F.count(F.lit(1)).alias("jobs"),
        *[_count_if(cat == F.lit(c)).alias(n) for c, n in zip(SIZE_CLASSES, names)],
    )


def workspace_name_conflicts(gold: DataFrame) -> DataFrame:
    """Workspaces seen under two or more distinct names.  The set of names
    is per workspace (bounded by its renames, not by its rows) and is built
    with partial aggregation, so a hot workspace does not gather its rows."""
    agg = gold.where(F.col("id_workspace").isNotNull()).groupBy("id_workspace").agg(
        F.array_sort(F.collect_set("nome_workspace")).alias("names"),
        F.count(F.lit(1)).alias("jobs"),
    )
    return (
        agg.withColumn("name_count", F.size("names"))
        .where(F.col("name_count") >= 2)
        .select("id_workspace", "names", "name_count", "jobs")
    )


def reprocessing_queue(gold: DataFrame) -> DataFrame:
    return gold.where(F.col("necessita_reprocessamento") == F.lit(True)).select(
        "id_enriquecimento", "id_workspace", "nome_workspace", "status_processamento",
        "total_contatos", "data_criacao",
    )


def status_labels(gold: DataFrame) -> DataFrame:
    return gold.select("id_enriquecimento", status_label(F.col("status_processamento")).alias("status_label"))


def serialize_jobs(gold: DataFrame) -> DataFrame:
    """All 14 columns with the three timestamps as ISO UTC text."""
    ts = {"data_criacao", "data_atualizacao", "data_atualizacao_dw"}
    return gold.select(
        *[format_iso_utc(F.col(c)).alias(c) if c in ts else F.col(c) for c in GOLD_COLUMNS]
    )


def job_report(gold: DataFrame) -> DataFrame:
    """The dashboard's job table: display columns, Yes/No flags and
    ``dd/MM/yyyy HH:mm`` dates."""

    def yes_no(c: str) -> Column:
        return F.when(F.col(c) == F.lit(True), F.lit("Yes")).otherwise(F.lit("No"))

    return gold.select(
        "nome_workspace", "total_contatos", "tipo_contato", "status_processamento",
        "duracao_processamento_minutos", "tempo_por_contato_minutos",
        yes_no("processamento_sucesso").alias("processamento_sucesso"),
        "categoria_tamanho_job",
        yes_no("necessita_reprocessamento").alias("necessita_reprocessamento"),
        format_br_minutes(F.col("data_criacao")).alias("data_criacao"),
        format_br_minutes(F.col("data_atualizacao")).alias("data_atualizacao"),
    )


def dashboard_snapshot(gold: DataFrame, k: int = 5) -> DataFrame:
    """Overview counts, success rate, mean duration and the top k workspaces
    in one row.  Both sides are single-row aggregates, joined on a constant."""
    counts = gold.agg(
        F.count(F.lit(1)).alias("total_jobs"),
        *_size_counts(),
        _success_pct().alias("success_pct"),
        _mean("duracao_processamento_minutos").alias("mean_duration_minutes"),
    ).withColumn("_k", F.lit(1))
    top = top_workspaces(gold, k).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "id_workspace", "nome_workspace", "total_jobs"))),
            lambda s: F.struct(s["id_workspace"].alias("id_workspace"), s["nome_workspace"].alias("nome_workspace"), s["total_jobs"].alias("total_jobs")),
        ).alias("top_workspaces")
    ).withColumn("_k", F.lit(1))
    return counts.join(F.broadcast(top), "_k").select(
        "total_jobs", *SIZE_COUNT_NAMES, "success_pct", "mean_duration_minutes", "top_workspaces"
    )


# Expected-result SQL (standard SQL over a table named gold_jobs), used by the tests
# to check the DataFrame queries against an independent engine.
OVERVIEW_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_jobs,
       CAST(count(*) FILTER (WHERE categoria_tamanho_job = 'PEQUENO') AS BIGINT) AS small_jobs,
       CAST(count(*) FILTER (WHERE categoria_tamanho_job = 'MEDIO') AS BIGINT) AS medium_jobs,
       CAST(count(*) FILTER (WHERE categoria_tamanho_job = 'GRANDE') AS BIGINT) AS large_jobs,
       CAST(count(*) FILTER (WHERE categoria_tamanho_job = 'MUITO_GRANDE') AS BIGINT) AS very_large_jobs
FROM gold_jobs
"""

OVERVIEW_KPIS_SQL = """
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE processamento_sucesso) / count(*) END AS success_pct,
       CAST(avg(duracao_processamento_minutos) AS DOUBLE) AS mean_duration_minutes
FROM gold_jobs
"""

COUNT_JOBS_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_jobs FROM gold_jobs"

COUNT_SUCCEEDED_SQL = """
SELECT CAST(count(*) FILTER (WHERE status_processamento = 'CONCLUIDO') AS BIGINT) AS succeeded_jobs FROM gold_jobs
"""

COUNT_BY_SIZE_SQL = """
SELECT c.categoria_tamanho_job, CAST(count(g.categoria_tamanho_job) AS BIGINT) AS jobs
FROM (VALUES ('PEQUENO'), ('MEDIO'), ('GRANDE'), ('MUITO_GRANDE')) AS c(categoria_tamanho_job)
LEFT JOIN gold_jobs g ON g.categoria_tamanho_job = c.categoria_tamanho_job
GROUP BY c.categoria_tamanho_job
"""

COUNT_BY_STATUS_SQL = """
SELECT status_processamento, CAST(count(*) AS BIGINT) AS jobs FROM gold_jobs GROUP BY status_processamento
"""

JOBS_PER_WORKSPACE_SQL = """
SELECT id_workspace, nome_workspace, CAST(count(*) AS BIGINT) AS total_jobs
FROM gold_jobs GROUP BY id_workspace, nome_workspace
"""

RANK_WORKSPACES_SQL = """
SELECT id_workspace, nome_workspace, total_jobs,
       CAST(row_number() OVER (ORDER BY total_jobs DESC, id_workspace ASC NULLS LAST,
                                        nome_workspace ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT id_workspace, nome_workspace, CAST(count(*) AS BIGINT) AS total_jobs
      FROM gold_jobs GROUP BY id_workspace, nome_workspace) t
"""

TOP_WORKSPACES_SQL = """
SELECT rank, id_workspace, nome_workspace, total_jobs FROM (""" + RANK_WORKSPACES_SQL + """) r WHERE rank <= 5
"""

JOBS_CREATED_PER_DAY_SQL = """
SELECT CAST(data_criacao AS DATE) AS day, CAST(count(*) AS BIGINT) AS jobs,
       CAST(count(*) FILTER (WHERE processamento_sucesso) AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE necessita_reprocessamento) AS BIGINT) AS to_reprocess
FROM gold_jobs WHERE data_criacao IS NOT NULL GROUP BY 1
"""

KPIS_PER_SIZE_CLASS_SQL = """
SELECT categoria_tamanho_job, CAST(count(*) AS BIGINT) AS jobs,
       100.0 * count(*) FILTER (WHERE processamento_sucesso) / count(*) AS success_pct,
       CAST(avg(duracao_processamento_minutos) AS DOUBLE) AS mean_duration_minutes,
       CAST(avg(tempo_por_contato_minutos) AS DOUBLE) AS mean_minutes_per_contact
FROM gold_jobs GROUP BY categoria_tamanho_job
"""

WORKSPACE_KPIS_SQL = """
SELECT id_workspace, CAST(count(*) AS BIGINT) AS jobs,
       CAST(count(*) FILTER (WHERE processamento_sucesso) AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE necessita_reprocessamento) AS BIGINT) AS to_reprocess,
       100.0 * count(*) FILTER (WHERE processamento_sucesso) / count(*) AS success_pct,
       CAST(avg(duracao_processamento_minutos) AS DOUBLE) AS mean_duration_minutes
FROM gold_jobs GROUP BY id_workspace
"""

WORKSPACE_SIZE_MIX_SQL = """
SELECT id_workspace, CAST(count(*) AS BIGINT) AS jobs,
       CAST(count(*) FILTER (WHERE categoria_tamanho_job = 'PEQUENO') AS BIGINT) AS small,
       CAST(count(*) FILTER (WHERE categoria_tamanho_job = 'MEDIO') AS BIGINT) AS medium,
       CAST(count(*) FILTER (WHERE categoria_tamanho_job = 'GRANDE') AS BIGINT) AS large,
       CAST(count(*) FILTER (WHERE categoria_tamanho_job = 'MUITO_GRANDE') AS BIGINT) AS very_large
FROM gold_jobs GROUP BY id_workspace
"""

REPROCESSING_QUEUE_SQL = """
SELECT id_enriquecimento, id_workspace, nome_workspace, status_processamento, total_contatos, data_criacao
FROM gold_jobs WHERE necessita_reprocessamento
"""

STATUS_LABELS_SQL = """
SELECT id_enriquecimento,
       CASE status_processamento WHEN 'CONCLUIDO' THEN 'Finished' WHEN 'FALHOU' THEN 'Failed'
            WHEN 'CANCELADO' THEN 'Canceled' WHEN 'EM_PROCESSAMENTO' THEN 'Processing' END AS status_label
FROM gold_jobs
"""


def gold_freshness(gold: DataFrame) -> DataFrame:
    """How long jobs took to reach gold: per load date (of
    data_atualizacao_dw), the rows loaded, the mean and largest lag in
    minutes from the source update (data_atualizacao) to the load, and how
    many loaded rows lack an update time, being null or the 1970 placeholder
    (left out of the lag)."""
    lag = F.timestamp_diff("SECOND", F.col("data_atualizacao"), F.col("data_atualizacao_dw")).cast("double") / F.lit(60.0)
    placeholder = F.coalesce(F.col("data_atualizacao") == F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.lit(True))
    real_lag = F.when(~placeholder, lag)
    return (
        gold.where(F.col("data_atualizacao_dw").isNotNull())
        .groupBy(F.to_date("data_atualizacao_dw").alias("load_day"))
        .agg(
            F.count(F.lit(1)).alias("rows_loaded"),
            F.avg(real_lag).cast("double").alias("mean_lag_minutes"),
            F.max(real_lag).cast("double").alias("max_lag_minutes"),
            _count_if(placeholder).alias("missing_update_time"),
        )
    )


GOLD_FRESHNESS_SQL = """
SELECT CAST(data_atualizacao_dw AS DATE) AS load_day, CAST(count(*) AS BIGINT) AS rows_loaded,
       avg(date_diff('second', data_atualizacao, data_atualizacao_dw) / 60.0)
           FILTER (WHERE data_atualizacao IS DISTINCT FROM TIMESTAMP '1970-01-01 00:00:00') AS mean_lag_minutes,
       max(date_diff('second', data_atualizacao, data_atualizacao_dw) / 60.0)
           FILTER (WHERE data_atualizacao IS DISTINCT FROM TIMESTAMP '1970-01-01 00:00:00') AS max_lag_minutes,
       CAST(count(*) FILTER (WHERE data_atualizacao IS NULL OR data_atualizacao = TIMESTAMP '1970-01-01 00:00:00') AS BIGINT) AS missing_update_time
FROM gold_jobs WHERE data_atualizacao_dw IS NOT NULL GROUP BY 1
"""


def workspace_daily_volume(gold: DataFrame) -> DataFrame:
    """Jobs per workspace and creation date (the series behind a
    per-workspace volume chart), with successes; rows without a creation
    time are left out, a null workspace is its own series."""
    return (
        gold.where(F.col("data_criacao").isNotNull())
        .groupBy("id_workspace", F.to_date("data_criacao").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            _count_if(F.col("processamento_sucesso") == F.lit(True)).alias("succeeded"),
        )
    )


WORKSPACE_DAILY_VOLUME_SQL = """
SELECT id_workspace, CAST(data_criacao AS DATE) AS day, CAST(count(*) AS BIGINT) AS jobs,
       CAST(count(*) FILTER (WHERE processamento_sucesso) AS BIGINT) AS succeeded
FROM gold_jobs WHERE data_criacao IS NOT NULL GROUP BY 1, 2
"""
