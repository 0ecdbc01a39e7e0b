"""In-hospital death risk learned from archived admission events (Spark MLlib).

Each distinct admission (event id) is one example: the label is its death flag;
features are its age, stay, costs, intensive-care indicators, sex, age band,
state and main diagnosis. The causes of death (`morte`, `cid_morte`) are never
features. Ids are split by their first hex digit into training (0-b) and
held-out (c-f) sets, so the split is stable across runs and replays. The model is
a logistic regression over one-hot categories and scaled numbers, trained and
applied by MLlib across the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitlake.operators.rollups import first_archived_copies
from admitlake.runtime import work_dir

HELD_OUT_PREFIXES = "cdef"
# Numeric features: event fields and fields of the nested source row.
NUMERIC_FEATURES = {
    "idade": "idade",
    "dias_permanencia": "dias_permanencia",
    "valor_aih": "valor_aih",
    "uti": "uti",
    "val_uti": "raw_aih.val_uti",
    "uti_mes_to": "raw_aih.uti_mes_to",
    "marca_uti": "raw_aih.marca_uti",
    "val_sh": "raw_aih.val_sh",
    "val_sp": "raw_aih.val_sp",
    "infehosp": "raw_aih.infehosp",
}
# Categorical features, one-hot encoded; `cid_group` is the first letter of the diagnosis.
CATEGORICAL_FEATURES = ["sexo", "faixa_etaria", "uf", "cid_principal", "cid_group", "cod_idade"]


def _categorical(name: str) -> Column:
    if name == "cid_group":
        return F.substring(F.col("cid_principal"), 1, 1)
    if name == "cod_idade":
        return F.col("raw_aih.cod_idade").cast("string")
    return F.col(name)


def examples(archived: DataFrame) -> DataFrame:
    """One row per distinct event id with a known outcome: features, label and held-out flag."""
    raw_fields = sorted({p.split(".", 1)[1] for p in NUMERIC_FEATURES.values() if p.startswith("raw_aih.")}
                        | {"cod_idade"})
    keyed = archived.where(F.col("id").isNotNull() & F.col("obito").isNotNull()).withColumn(
        "raw_aih", F.struct(*[F.col(f"raw_aih.{f}").alias(f) for f in raw_fields]))
    firsts = first_archived_copies(
        keyed,
        ["id", "obito", "idade", "dias_permanencia", "valor_aih", "uti", "sexo", "faixa_etaria", "uf",
         "cid_principal", "raw_aih", "_ingestao_timestamp", "replay_sequence"],
    )
    cols = {**{f"n_{k}": F.col(path).cast("double") for k, path in NUMERIC_FEATURES.items()},
            **{f"c_{k}": F.coalesce(_categorical(k), F.lit("?")) for k in CATEGORICAL_FEATURES}}
    return firsts.select(
        "id",
        F.col("obito").cast("double").alias("label"),
        F.lower(F.substring("id", 1, 1)).isin(*HELD_OUT_PREFIXES).alias("held_out"),
        *[c.alias(n) for n, c in cols.items()],
    )


def risk_pipeline() -> Pipeline:
    numeric = [f"n_{k}" for k in NUMERIC_FEATURES]
    imputed = [f"i_{k}" for k in NUMERIC_FEATURES]
    categorical = [f"c_{k}" for k in CATEGORICAL_FEATURES]
    indexed = [f"x_{k}" for k in CATEGORICAL_FEATURES]
    onehot = [f"o_{k}" for k in CATEGORICAL_FEATURES]
    stages = [
        Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
        StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
        VectorAssembler(inputCols=imputed, outputCol="_numbers", handleInvalid="keep"),
        StandardScaler(inputCol="_numbers", outputCol="_scaled", withMean=True, withStd=True),
        VectorAssembler(inputCols=["_scaled", *onehot], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                           elasticNetParam=0.0, standardization=False),
    ]
    return Pipeline(stages=stages)


def train(examples_df: DataFrame) -> PipelineModel:
    """Fits the pipeline on the training ids only.

    A fitted classifier keeps a summary of its training, which refers to the session. Tasks would
    get it along with the coefficients, and a session that has observed a query can't be sent to
    them. A classifier that was saved and loaded again has the coefficients only.
    """
    *features, fitted = risk_pipeline().fit(examples_df.where(~F.col("held_out"))).stages
    path = work_dir(examples_df.sparkSession, "risk")
    fitted.save(path)
    return PipelineModel([*features, LogisticRegressionModel.load(path)])


def score(model: PipelineModel, examples_df: DataFrame) -> DataFrame:
    """Every example's death risk in [0, 1], with its held-out flag."""
    scored = model.transform(examples_df)
    return scored.select("id", vector_to_array("probability")[1].cast("double").alias("risk"), "held_out")
