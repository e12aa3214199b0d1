"""Schemas and enumerations of every layer."""

from pyspark.sql import types as T

SOURCE_COLUMNS = [
    "id",
    "id_workspace",
    "workspace_name",
    "total_contacts",
    "contact_type",
    "status",
    "created_at",
    "updated_at",
]

SOURCE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("id_workspace", T.StringType()),
        T.StructField("workspace_name", T.StringType()),
        T.StructField("total_contacts", T.IntegerType()),
        T.StructField("contact_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

JOB_INSERTS = T.StructType(
    [
        T.StructField("insert_batch", T.LongType()),
        T.StructField("inserted_at", T.TimestampNTZType()),
    ]
    + SOURCE.fields
)

# A record as the paged endpoint writes it: times are ISO text.
PAGE_RECORD = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("id_workspace", T.StringType()),
        T.StructField("workspace_name", T.StringType()),
        T.StructField("total_contacts", T.IntegerType()),
        T.StructField("contact_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
    ]
)

# The same record read leniently: every field as its raw JSON text, so a
# wrongly typed value is seen instead of silently becoming null.
RAW_RECORD = T.StructType([T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS])

PAGE_META = T.StructType(
    [
        T.StructField("current_page", T.IntegerType()),
        T.StructField("items_per_page", T.IntegerType()),
        T.StructField("total_items", T.LongType()),
        T.StructField("total_pages", T.LongType()),
    ]
)

PAGE_FETCHES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("execution_id", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("page_limit", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

BRONZE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("payload_json", T.StringType()),
        T.StructField("dw_ingested_at", T.TimestampNTZType()),
        T.StructField("dw_updated_at", T.TimestampNTZType()),
        T.StructField("execution_id", T.StringType()),
        T.StructField("source_page", T.IntegerType()),
    ]
)

# The part of a bronze payload the gold transform reads: the record.  The
# page meta stored beside it is not parsed, so its shape cannot fail a refresh.
BRONZE_PAYLOAD = T.StructType([T.StructField("data", RAW_RECORD)])

GOLD = T.StructType(
    [
        T.StructField("id_enriquecimento", T.StringType()),
        T.StructField("id_workspace", T.StringType()),
        T.StructField("nome_workspace", T.StringType()),
        T.StructField("total_contatos", T.IntegerType()),
        T.StructField("tipo_contato", T.StringType()),
        T.StructField("status_processamento", T.StringType()),
        T.StructField("duracao_processamento_minutos", T.DoubleType()),
        T.StructField("tempo_por_contato_minutos", T.DoubleType()),
        T.StructField("processamento_sucesso", T.BooleanType()),
        T.StructField("categoria_tamanho_job", T.StringType()),
        T.StructField("necessita_reprocessamento", T.BooleanType()),
        T.StructField("data_criacao", T.TimestampNTZType()),
        T.StructField("data_atualizacao", T.TimestampNTZType()),
        T.StructField("data_atualizacao_dw", T.TimestampNTZType()),
    ]
)
GOLD_COLUMNS = GOLD.fieldNames()

RUN_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("execution_id", T.StringType()),
        T.StructField("parent_execution_id", T.StringType()),
        T.StructField("run_kind", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("event_at", T.TimestampNTZType()),
        T.StructField("records_counter", T.LongType()),
    ]
)

SEARCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("workspace_id", T.StringType()),
        T.StructField("page_size", T.IntegerType()),
        T.StructField("page_index", T.IntegerType()),
    ]
)

TABLES = {
    "source_jobs": SOURCE,
    "job_inserts": JOB_INSERTS,
    "page_fetches": PAGE_FETCHES,
    "late_fetches": PAGE_FETCHES,
    "bronze_jobs": BRONZE,
    "gold_jobs": GOLD,
    "run_events": RUN_EVENTS,
    "search_requests": SEARCH_REQUESTS,
}

# Size classes of a job, in order, with the Portuguese labels gold stores.
SIZE_CLASSES = ["PEQUENO", "MEDIO", "GRANDE", "MUITO_GRANDE"]
# Source status -> gold status; anything else becomes EM_PROCESSAMENTO.
STATUS_PT = {"COMPLETED": "CONCLUIDO", "FAILED": "FALHOU", "CANCELED": "CANCELADO"}
STATUS_OTHER = "EM_PROCESSAMENTO"
# Gold status -> the dashboard's English label.
STATUS_LABELS = {
    "CONCLUIDO": "Finished",
    "FALHOU": "Failed",
    "CANCELADO": "Canceled",
    "EM_PROCESSAMENTO": "Processing",
}
RUN_RUNNING, RUN_SUCCESS, RUN_FAILED = "RUNNING", "SUCCESS", "FAILED"
