"""Fixed schemas shared by the batch jobs, the stream jobs and the serving tables.

Every schema is declared once here and never inferred, so a reader that needs the
18 core event fields and a writer that produces all 22 agree on names and types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 42 columns of the raw admissions table, in declared order, with their types.
AIH_FIELDS: list[tuple[str, T.DataType]] = [
    ("ano_cmpt", T.IntegerType()),
    ("mes_cmpt", T.IntegerType()),
    ("dt_inter", T.StringType()),
    ("dt_saida", T.StringType()),
    ("cep", T.StringType()),
    ("munic_res", T.StringType()),
    ("munic_mov", T.StringType()),
    ("cgc_hosp", T.StringType()),
    ("cnes", T.StringType()),
    ("nasc", T.StringType()),
    ("sexo", T.IntegerType()),
    ("idade", T.IntegerType()),
    ("cod_idade", T.IntegerType()),
    ("nacional", T.StringType()),
    ("instru", T.IntegerType()),
    ("raca_cor", T.IntegerType()),
    ("etnia", T.StringType()),
    ("cbor", T.StringType()),
    ("morte", T.IntegerType()),
    ("uti_mes_to", T.IntegerType()),
    ("marca_uti", T.IntegerType()),
    ("val_uti", T.DecimalType(12, 2)),
    ("proc_solic", T.StringType()),
    ("proc_rea", T.StringType()),
    ("val_sh", T.DecimalType(12, 2)),
    ("val_sp", T.DecimalType(12, 2)),
    ("n_aih", T.StringType()),
    ("val_tot", T.DecimalType(12, 2)),
    ("infehosp", T.IntegerType()),
    ("ind_vdrl", T.IntegerType()),
    ("diag_princ", T.StringType()),
    ("diag_secun", T.StringType()),
    ("diagsec1", T.StringType()),
    ("diagsec2", T.StringType()),
    ("diagsec3", T.StringType()),
    ("diagsec4", T.StringType()),
    ("diagsec5", T.StringType()),
    ("diagsec6", T.StringType()),
    ("diagsec7", T.StringType()),
    ("diagsec8", T.StringType()),
    ("diagsec9", T.StringType()),
    ("cid_morte", T.StringType()),
]

AIH_COLUMNS: list[str] = [name for name, _ in AIH_FIELDS]
AIH_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in AIH_FIELDS])

# The nested copy of the source row carried by every event: money becomes DOUBLE.
RAW_AIH_SCHEMA = T.StructType(
    [
        T.StructField(n, T.DoubleType() if isinstance(t, T.DecimalType) else t, True)
        for n, t in AIH_FIELDS
    ]
)

# The 18 core event fields that the speed and batch layers read, in order.
CORE_EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.StringType()),
    ("timestamp", T.StringType()),
    ("uf", T.StringType()),
    ("municipio_codigo", T.StringType()),
    ("cnes", T.StringType()),
    ("cid_principal", T.StringType()),
    ("cid_descricao", T.StringType()),
    ("sexo", T.StringType()),
    ("faixa_etaria", T.StringType()),
    ("idade", T.IntegerType()),
    ("carater_internacao", T.StringType()),
    ("data_internacao", T.StringType()),
    ("data_alta", T.StringType()),
    ("dias_permanencia", T.IntegerType()),
    ("valor_aih", T.DoubleType()),
    ("obito", T.BooleanType()),
    ("uti", T.BooleanType()),
    ("procedimento_principal", T.StringType()),
]
CORE_EVENT_COLUMNS: list[str] = [name for name, _ in CORE_EVENT_FIELDS]
CORE_EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CORE_EVENT_FIELDS])

# The full 22-field event: the core, three lineage fields and the nested source row.
EVENT_FIELDS: list[tuple[str, T.DataType]] = CORE_EVENT_FIELDS + [
    ("source_table", T.StringType()),
    ("replay_sequence", T.LongType()),
    ("replay_cycle", T.IntegerType()),
    ("raw_aih", RAW_AIH_SCHEMA),
]
EVENT_COLUMNS: list[str] = [name for name, _ in EVENT_FIELDS]
EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

# The archived event: the event plus the time it was archived.
MASTER_SCHEMA = T.StructType(
    list(EVENT_SCHEMA.fields) + [T.StructField("_ingestao_timestamp", T.TimestampType(), True)]
)

# The columns of a log record, as a Kafka source delivers them.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

COUNT_MAP = T.MapType(T.StringType(), T.LongType())

# Serving tables: key columns first.
BATCH_VIEW_KEY = ["uf", "ano", "mes"]
BATCH_VIEW_SCHEMA = T.StructType(
    [
        T.StructField("uf", T.StringType(), True),
        T.StructField("ano", T.IntegerType(), True),
        T.StructField("mes", T.IntegerType(), True),
        T.StructField("total_internacoes", T.LongType(), True),
        T.StructField("total_obitos", T.LongType(), True),
        T.StructField("total_valor", T.DoubleType(), True),
        T.StructField("tempo_medio_permanencia", T.DoubleType(), True),
        T.StructField("internacoes_por_faixa_etaria", COUNT_MAP, True),
        T.StructField("internacoes_por_cid", COUNT_MAP, True),
        T.StructField("processado_em", T.TimestampType(), True),
        T.StructField("versao_batch", T.IntegerType(), True),
    ]
)

SPEED_VIEW_KEY = ["uf", "janela_inicio", "janela_fim"]
# Speed serving rows expire this long after their last write.
SPEED_VIEW_TTL_SECONDS = 604_800
SPEED_VIEW_SCHEMA = T.StructType(
    [
        T.StructField("uf", T.StringType(), True),
        T.StructField("janela_inicio", T.TimestampType(), True),
        T.StructField("janela_fim", T.TimestampType(), True),
        T.StructField("total_internacoes", T.LongType(), True),
        T.StructField("total_obitos", T.LongType(), True),
        T.StructField("total_valor", T.DoubleType(), True),
        T.StructField("internacoes_por_cid", COUNT_MAP, True),
        T.StructField("processado_em", T.TimestampType(), True),
    ]
)

MERGED_VIEW_KEY = ["uf", "ano", "mes", "fonte"]
MERGED_VIEW_SCHEMA = T.StructType(
    [
        T.StructField("uf", T.StringType(), True),
        T.StructField("ano", T.IntegerType(), True),
        T.StructField("mes", T.IntegerType(), True),
        T.StructField("fonte", T.StringType(), True),
        T.StructField("total_internacoes", T.LongType(), True),
        T.StructField("total_obitos", T.LongType(), True),
        T.StructField("total_valor", T.DoubleType(), True),
        T.StructField("tempo_medio_permanencia", T.DoubleType(), True),
        T.StructField("atualizado_em", T.TimestampType(), True),
    ]
)

# The merged view as it is stored: sums that add up, per log partition, and how far in it they go.
MERGED_PARTS_KEY = [*MERGED_VIEW_KEY, "topic", "partition"]
MERGED_PARTS_SCHEMA = T.StructType(
    [
        *MERGED_VIEW_SCHEMA.fields[:4],
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("last_offset", T.LongType(), True),
        T.StructField("n", T.LongType(), True),
        T.StructField("deaths", T.LongType(), True),
        T.StructField("valor_sum", T.DoubleType(), True),
        T.StructField("valor_n", T.LongType(), True),
        T.StructField("dias_sum", T.DoubleType(), True),
        T.StructField("dias_n", T.LongType(), True),
        T.StructField("atualizado_em", T.TimestampType(), True),
    ]
)

RUN_CONTROL_KEY = ["tipo_processamento"]
RUN_CONTROL_SCHEMA = T.StructType(
    [
        T.StructField("tipo_processamento", T.StringType(), True),
        T.StructField("ultima_execucao", T.TimestampType(), True),
        T.StructField("offset_kafka", T.LongType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("detalhes", T.StringType(), True),
    ]
)

# Monthly metric columns shared by batch_view, merged_view and the rollups.
MONTHLY_METRICS = [
    "total_internacoes",
    "total_obitos",
    "total_valor",
    "tempo_medio_permanencia",
]
