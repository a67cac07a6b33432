"""The departure-delay model: training rows, split, encoding, forest, metrics, scoring.

Codes are indexed with ``pyspark.ml``; the forest is grown and applied in
Spark tasks (see ``forest``), and scoring is a ``transform`` over a whole
table of requests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens import schemas as S
from flightlens.functions import text as X
from flightlens.functions import times as TM
from flightlens.operators import forest

MIN_TRAINING_ROWS = 200
TEST_SIZE = 0.2
SEED = 42
# Most training rows that a few trees are grown on together, about; one task holds them.
FIT_ROWS = 1_000_000
# Forest settings: 300 trees, at least 2 rows per leaf, every feature tried
# at each split, and trees of up to 30 levels.
NUM_TREES = 300
MAX_DEPTH = 30
MIN_ROWS_PER_LEAF = 2
# Valid ranges of the scoring inputs.
VALID_RANGES = {"scheduled_dep_hour": (0, 23), "day_of_week": (0, 6), "month": (1, 12), "duration": (1, 2000)}


def training_set(flight_delays: DataFrame, flights: DataFrame, airports: DataFrame,
                 airlines: DataFrame) -> DataFrame:
    """Seven features and the departure delay per fact, with the fact's ``delay_id``."""
    return dated_training_set(flight_delays, flights, airports, airlines).drop("dep_time_utc", "collected_at")


def dated_training_set(flight_delays: DataFrame, flights: DataFrame, airports: DataFrame,
                       airlines: DataFrame) -> DataFrame:
    """The training rows with the times of their departure and of their collection."""
    f = flight_delays.where(F.col("dep_delay").isNotNull() & F.col("dep_time_utc").isNotNull()
                            & F.col("duration").isNotNull())
    dep = airports.select(F.col("airport_id").alias("dep_airport_id"), F.col("iata_code").alias("origin_airport"))
    arr = airports.select(F.col("airport_id").alias("arr_airport_id"),
                          F.col("iata_code").alias("destination_airport"))
    al = airlines.select("airline_id", F.col("iata_code").alias("airline"))
    j = (f.join(flights.select("flight_id", "airline_id", "dep_airport_id", "arr_airport_id"), "flight_id")
         .join(al, "airline_id", "left").join(dep, "dep_airport_id", "left").join(arr, "arr_airport_id", "left")
         .where(F.col("airline").isNotNull() & F.col("origin_airport").isNotNull()
                & F.col("destination_airport").isNotNull()))
    return j.select(
        "delay_id", "airline", "origin_airport", "destination_airport",
        F.hour("dep_time_utc").cast("int").alias("scheduled_dep_hour"),
        TM.day_of_week_sunday0(F.col("dep_time_utc")).alias("day_of_week"),
        F.month("dep_time_utc").cast("int").alias("month"),
        F.col("duration").cast("int").alias("duration"),
        F.col("dep_delay").cast("int").alias("dep_delay"), "dep_time_utc", "collected_at")


def require_rows(df: DataFrame, min_rows: int = MIN_TRAINING_ROWS) -> None:
    """Fail with a clear error when fewer than ``min_rows`` rows exist (reads at most that many)."""
    n = df.limit(min_rows).count()
    if n < min_rows:
        raise ValueError(f"training needs at least {min_rows} rows, found {n}")


def test_flag(delay_id, seed: int = SEED, test_size: float = TEST_SIZE):
    """Whether a row is a test row: a uniform hash of its id and the seed, below the test share.

    The first eight hex digits of ``md5('<seed>:<id>')`` read as an integer
    and divided by 2**32 give a value in [0, 1); it depends on nothing but
    the id and the seed.
    """
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), delay_id.cast("string"))), 1, 8), 16, 10)
    return (h.cast("double") / F.lit(float(2 ** 32))) < F.lit(float(test_size))


def split_training_set(df: DataFrame, test_size: float = TEST_SIZE, seed: int = SEED,
                       min_rows: int = MIN_TRAINING_ROWS) -> DataFrame:
    """The rows with ``is_test``; raises ``ValueError`` under ``min_rows`` rows."""
    require_rows(df, min_rows)
    return df.withColumn("is_test", test_flag(F.col("delay_id"), seed, test_size))


def code_stages() -> list:
    """Indices of the codes, in ascending code order; unseen and NULL codes come after the last."""
    return [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
            for c in S.CATEGORICAL_FEATURES]


def feature_stages() -> list:
    """One-hot codes (every seen category kept, an unseen one all zeros), then the numbers unscaled.

    ``StringIndexer(handleInvalid='keep')`` puts unseen and NULL codes in an
    extra last index, and ``OneHotEncoder(dropLast=True)`` drops exactly that
    slot, so each seen code has its own slot in ascending code order.
    """
    stages = code_stages()
    stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in S.CATEGORICAL_FEATURES],
                                outputCols=[f"{c}_vec" for c in S.CATEGORICAL_FEATURES], dropLast=True))
    stages.append(VectorAssembler(inputCols=[f"{c}_vec" for c in S.CATEGORICAL_FEATURES] + S.NUMERIC_FEATURES,
                                  outputCol="features", handleInvalid="keep"))
    return stages


def encode_features(train: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Fit the encoder on ``train`` and apply it to ``rows`` (default: the same rows)."""
    model = Pipeline(stages=feature_stages()).fit(train)
    out = model.transform(train if rows is None else rows)
    return out.select("delay_id", vector_to_array("features").alias("features"))


@dataclass
class DelayModel:
    """The codes seen in training and the trees, a table with a row each."""

    encoder: PipelineModel
    trees: DataFrame
    num_trees: int

    @property
    def labels(self) -> list[list[str]]:
        """The codes of each feature, none for a number."""
        return [list(s.labels) for s in self.encoder.stages] + [[] for _ in S.NUMERIC_FEATURES]

    def transform(self, rows: DataFrame) -> DataFrame:
        """The rows with their ``prediction``."""
        return forest.predict(self.trees, self.encoder.transform(rows), FOREST_COLUMNS, [len(c) for c in self.labels], self.num_trees)

    def save(self, path: str) -> None:
        self.encoder.write().save(f"{path}/encoder")
        self.trees.write.parquet(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DelayModel:
        trees = spark.read.schema(forest.TREE).parquet(f"{path}/trees")
        return cls(PipelineModel.load(f"{path}/encoder"), trees, trees.count())

    def release(self) -> None:
        """Drop the trees kept since training."""
        self.trees.unpersist()


# What the forest reads: the one slot of each code that is set, and the numbers.
FOREST_COLUMNS = [f"{c}_idx" for c in S.CATEGORICAL_FEATURES] + S.NUMERIC_FEATURES


def train_delay_model(train: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
                      seed: int = SEED, share: float = 1.0) -> DelayModel:
    """Fit encoder and forest on the training rows only; with a ``share`` below 1, every few trees on other ones of them.

    The trees are kept for the model's users until it is released.
    """
    encoder = Pipeline(stages=code_stages()).fit(train)
    codes = [len(s.labels) for s in encoder.stages] + [0] * len(S.NUMERIC_FEATURES)
    trees = forest.grow(encoder.transform(train), FOREST_COLUMNS, codes, S.TARGET, "delay_id", num_trees, max_depth,
                        MIN_ROWS_PER_LEAF, seed, share)
    return DelayModel(encoder, trees.persist(), num_trees)


def feature_importance(model: DelayModel) -> DataFrame:
    """How much each encoded feature counts in a trained forest: feature, category and importance.

    Codes have a row per category seen in training; numbers have one with a null category. An importance is
    the feature's share of the reduction in squared error, averaged over the trees; all add up to 1, and
    features that no tree splits on have 0.
    """
    slots = [(i, k if codes else None, S.FEATURES[i], code) for i, codes in enumerate(model.labels) for k, code in enumerate(codes or [None])]
    named = SparkSession.active().createDataFrame(slots, "slot_feature int, slot_code int, feature string, category string")
    shares = forest.importance(model.trees).withColumnsRenamed({"feature": "f", "code": "c"})
    return (named.join(shares, (F.col("slot_feature") == F.col("f")) & F.col("slot_code").eqNullSafe(F.col("c")), "left")
            .select("feature", "category", F.coalesce("importance", F.lit(0.0)).alias("importance")))


def evaluate_model(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n, MAE, RMSE and R² of unclamped predictions, in one aggregation.

    R² is 1 - SSE/SST with SST around the label mean; when SST is 0 it is
    1.0 for a perfect fit and 0.0 otherwise.
    """
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    agg = predictions.agg(F.count("*").alias("n"), F.avg(F.abs(y - p)).alias("mae"),
                          F.sum((y - p) * (y - p)).alias("sse"), F.var_pop(y).alias("var_y"))
    sst = F.col("var_y") * F.col("n")
    r2 = (F.when(F.col("n") == 0, F.lit(None).cast("double"))
          .when(sst == 0, F.when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(1.0 - F.col("sse") / sst))
    return agg.select(F.col("n").cast("long").alias("n"), F.col("mae").cast("double").alias("mae"),
                      F.sqrt(F.col("sse") / F.col("n")).alias("rmse"), r2.alias("r2"))


def _parse_int_text(c):
    """Integer from typed-in text: optional sign and digits, optionally '.' and zeros only."""
    s = X.strip(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+(\.0*)?$"),
                  F.regexp_replace(s, r"\.0*$", "").try_cast("int"))


def prepare_scoring_input(requests: DataFrame) -> DataFrame:
    """Clean typed-in requests into model features and flag those outside the valid ranges."""
    cols = [F.col("request_id")]
    cols += [X.clean_code(F.col(c)).alias(c) for c in S.CATEGORICAL_FEATURES]
    cols += [_parse_int_text(F.col(c)).alias(c) for c in S.NUMERIC_FEATURES]
    df = requests.select(*cols)
    valid = F.lit(True)
    for c, (lo, hi) in VALID_RANGES.items():
        valid = valid & F.coalesce(F.col(c).between(lo, hi), F.lit(False))
    return df.withColumn("is_valid", valid)


def predict_delays(model: DelayModel, prepared: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Score prepared requests; predictions floor at 0 and are NULL for invalid requests.

    Requests are aligned to the model's feature list and every row goes
    through the model (codes unseen in training are an all-zero block);
    invalid rows then get NULL.
    """
    feats = list(features or S.FEATURES)
    aligned = prepared.select("request_id", "is_valid", *feats)
    scored = model.transform(aligned)
    return scored.select("request_id", "is_valid",
                         F.when(F.col("is_valid"), F.greatest(F.lit(0.0), F.col("prediction")))
                         .alias("predicted_delay"))
