"""Save and load fitted encoders as two Parquet tables, so that new data is encoded consistently."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import inline

from tallynet.functions.constants import typed_literal
from tallynet.operators.encoding import Encoder, FeatureSpec
from tallynet.sources.folders import write_folder
from tallynet.workspace import materialize_with_metrics

_FEATURES_SCHEMA = (
    "position INT, column_name STRING, is_category BOOLEAN, splits ARRAY<DOUBLE>"
)
_CATEGORIES_SCHEMA = "column_name STRING, category STRING, code INT, n BIGINT"


def save_encoder(encoder: Encoder, path: str) -> None:
    spec = encoder.spec
    categories_df = encoder.categories.frame
    features = [
        {
            "position": position,
            "column_name": column,
            "is_category": column in spec.categories,
            "splits": encoder.splits.get(column),
        }
        for position, column in enumerate(spec.columns)
    ]
    single_row_df = categories_df.sparkSession.range(1, numPartitions=1)
    write_folder(
        single_row_df.select(
            inline(typed_literal(features, f"array<struct<{_FEATURES_SCHEMA}>>"))
        ),
        f"{path}/features",
    )
    write_folder(categories_df, f"{path}/categories")


def load_encoder(spark: SparkSession, path: str) -> Encoder:
    features = sorted(
        spark.read.schema(_FEATURES_SCHEMA).parquet(f"{path}/features").collect()
    )
    spec = FeatureSpec(
        columns=tuple(feature.column_name for feature in features),
        categories=tuple(
            feature.column_name for feature in features if feature.is_category
        ),
    )
    splits = {
        feature.column_name: feature.splits for feature in features if feature.splits
    }
    return Encoder(
        spec,
        splits,
        materialize_with_metrics(
            spark.read.schema(_CATEGORIES_SCHEMA).parquet(f"{path}/categories")
        ),
    )
