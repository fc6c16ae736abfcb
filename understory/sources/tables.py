"""Input table schemas, and readers that filter out invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from understory.functions.vectors import is_vector
from understory.operators.centers import Centers, Model, load_if_small

POINT_WIDTH = 8
PLACE_WIDTH = 2
EMBEDDING_WIDTH = 64
TSV_WIDTH = 13
CSV_WIDTH = 2

SCHEMAS = {
    "points": "point_id long, store_id long, batch_id long, features array<double>",
    "point_feed": (
        "reading_id long, point_id long, observed_at timestamp, received_at timestamp, "
        "features array<double>"
    ),
    "point_pairs": "pair_id long, left_id long, right_id long",
    "point_labels": "point_id long, label string",
    "places": "place_id long, kind string, coords array<double>",
    "place_shards": "place_id long, shard_id long",
    "tsv_lines": "file_id long, line_no long, line string",
    "csv_lines": "file_id long, line_no long, line string",
    "profile_lines": "profile_id long, line string",
    "attribute_lines": "line_no long, line string",
    "centers": "model_name string, cluster_id long, center array<double>",
    "run_requests": (
        "run_id long, k int, max_iterations int, epsilon double, random_state int, "
        "t1 double, t2 double"
    ),
    "events": "user_id long, event_type string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "orders": "o_orderkey long, o_orderstatus string, o_orderpriority string",
    "lineitem": (
        "l_orderkey long, l_linenumber int, l_quantity double, l_discount double, l_tax double"
    ),
}


class Tables:
    """Reads input tables from a directory that stores each one as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.folder = data_dir

    def raw(self, name: str) -> DataFrame:
        """Read a table with its declared schema and no filtering."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def points(self, *extra_exprs: str) -> DataFrame:
        """Return accounts with a valid vector as ``id``, ``features`` and any ``extra_exprs``."""
        valid_df = self.raw("points").where(is_vector("features", POINT_WIDTH))
        return valid_df.selectExpr("point_id AS id", "features", *extra_exprs)

    def readings(self) -> DataFrame:
        """Return readings with a valid vector, including any duplicate deliveries."""
        return self.raw("point_feed").where(is_vector("features", POINT_WIDTH))

    def labels(self) -> DataFrame:
        """Return manually assigned account types as ``id`` and ``label``."""
        return self.raw("point_labels").withColumnRenamed("point_id", "id")

    def places(self, kind: str | None = None) -> DataFrame:
        """Return places with valid coordinates as points, optionally filtered by ``kind``."""
        valid_df = self.raw("places").where(is_vector("coords", PLACE_WIDTH))
        filtered_df = valid_df.where(F.col("kind") == kind) if kind else valid_df
        return filtered_df.selectExpr("place_id AS id", "coords AS features")

    def embeddings(self, *extra_exprs: str) -> DataFrame:
        """Return valid embeddings as points, cast to ``array<double>``."""
        valid_df = self.raw("embeddings").where(is_vector("embedding", EMBEDDING_WIDTH))
        return valid_df.selectExpr(
            "vec_id AS id", "embedding::array<double> AS features", *extra_exprs
        )

    def model(self, name: str, width: int = POINT_WIDTH) -> DataFrame:
        """Return a stored model's valid centers as a DataFrame."""
        is_valid_model_center = (F.col("model_name") == name) & is_vector(
            "center", width
        )
        return self.raw("centers").where(is_valid_model_center).drop("model_name")

    def start(self, name: str, width: int = POINT_WIDTH) -> Model:
        """Return a stored model's valid centers, collected if small enough to broadcast."""
        return load_if_small(self.model(name, width), width)

    def centers(self, name: str, width: int = POINT_WIDTH) -> Centers:
        """Collect a stored model's valid centers to the driver."""
        return Centers.load(self.model(name, width), width)
