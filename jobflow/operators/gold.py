"""Bronze payloads to typed gold rows.

One projection over the bronze scan: the payload is parsed with
``from_json`` and every gold column is a built-in expression, so the whole
transform is a single whole-stage-codegen span with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobflow import schemas
from jobflow.functions import jobs as J
from jobflow.functions import timestamps as TS



def epoch() -> Column:
    """1970-01-01 00:00:00, the value of a missing source time."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def parse_bronze(bronze: DataFrame, failfast: bool = False) -> DataFrame:
    """Bronze with its payload parsed: adds ``data`` (the eight record fields
    as raw JSON text; absent and null both read as null).

    With ``failfast`` a payload that is not valid JSON raises instead of
    reading as nulls."""
    opts = {"mode": "FAILFAST"} if failfast else {}
    p = F.from_json(F.col("payload_json"), schemas.BRONZE_PAYLOAD, opts)
    return bronze.withColumn("_p", p).select("*", F.col("_p.data").alias("data")).drop("_p")


def _checked_time(text: Column, parts: Column, what: str, key: Column) -> Column:
    """Instant of ISO text, cut to seconds; null text is the epoch; present but
    unparsable text fails the job."""
    bad = text.isNotNull() & parts["wall_seconds"].isNull()
    err = F.raise_error(
        F.concat(F.lit(f"unparsable {what} in bronze payload of id "), F.coalesce(key, F.lit("null")), F.lit(": "), text)
    )
    return F.when(text.isNull(), epoch()).when(bad, err).otherwise(TS.instant_seconds_from(parts))


def to_gold(bronze: DataFrame, now: str, strict: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One gold row per bronze row; nothing is filtered.

    ``now`` is the run's load time (``yyyy-MM-dd HH:mm:ss``).  With ``strict``
    (the refresh job) a null or non-JSON payload fails the job as well; an
    unparsable time always does.  Columns in ``keep`` follow the gold ones.
    """
    df = parse_bronze(bronze, failfast=strict)
    d = F.col("data")
    key = F.col("id")
    if strict:
        df = df.withColumn(
            "data",
            F.when(
                F.col("payload_json").isNull() | F.col("data").isNull(),
                F.raise_error(F.concat(F.lit("bronze payload is not a JSON record for id "), F.coalesce(key, F.lit("null")))),
            ).otherwise(F.col("data")),
        )
    df = TS.with_iso(df, "_ca", d["created_at"])
    df = TS.with_iso(df, "_ua", d["updated_at"])
    created = _checked_time(d["created_at"], F.col("_ca"), "created_at", key)
    updated = _checked_time(d["updated_at"], F.col("_ua"), "updated_at", key)
    # Stage the times, count and duration as columns: each is then computed
    # once per row, also where a conditional branch uses it again.
    df = df.select(
        "*",
        created.alias("_cs"), updated.alias("_us"),
        d["total_contacts"].try_cast("int").alias("_n"),
    )
    created_ms, updated_ms = TS.add_millis(F.col("_cs"), F.col("_ca")), TS.add_millis(F.col("_us"), F.col("_ua"))
    df = df.withColumn("_dur", F.timestamp_diff("MILLISECOND", created_ms, updated_ms).cast("double") / F.lit(60000.0))
    total, duration = F.col("_n"), F.col("_dur")
    created_s, updated_s = F.col("_cs"), F.col("_us")
    status = d["status"]
    return df.select(
        key.alias("id_enriquecimento"),
        d["id_workspace"].alias("id_workspace"),
        d["workspace_name"].alias("nome_workspace"),
        total.alias("total_contatos"),
        J.contact_type_pt(d["contact_type"]).alias("tipo_contato"),
        J.status_pt(status).alias("status_processamento"),
        duration.alias("duracao_processamento_minutos"),
        J.minutes_per_contact(duration, total).alias("tempo_por_contato_minutos"),
        J.is_success(status).alias("processamento_sucesso"),
        J.size_category(total).alias("categoria_tamanho_job"),
        J.needs_reprocessing(status).alias("necessita_reprocessamento"),
        created_s.alias("data_criacao"),
        updated_s.alias("data_atualizacao"),
        F.lit(now).cast("timestamp_ntz").alias("data_atualizacao_dw"),
        *keep,
    )
