"""Star catalogue cleaning and preprocessing for the temperature network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.rules import recode
from tablewright.functions.strings import empty_to_null, squeeze
from tablewright.jobs import DEFAULT_SEED, job
from tablewright.operators.duplicates import first_per_key, summarize_duplicates
from tablewright.operators.encoding import OrdinalEncoder
from tablewright.operators.profile import missing_values
from tablewright.operators.sampling import stratified_split
from tablewright.operators.scaling import Scaler
from tablewright.session import checkpoint
from tablewright.sources.store import VersionedStore
from tablewright.sources.tables import read_table

KEY = ["row_no"]
NUMERIC_FEATURES = ("luminosity", "radius", "absolute_magnitude")
RECORD_COLUMNS = ("temperature", *NUMERIC_FEATURES, "star_type", "star_color")
# Maps spelling variants to canonical colour names.
COLOUR_SPELLINGS = {
    "blue-white": "blue_white",
    "blue white": "blue_white",
    "whitish": "white",
    "white-yellow": "white_yellow",
    "yellow-white": "white_yellow",
    "yellowish white": "white_yellow",
    "yellowish": "yellow",
    "pale yellow": "yellow",
    "pale yellow orange": "orange",
    "orange-red": "red",
    "red-orange": "red",
    "reddish": "red",
}


@job
def stars_clean_catalogue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Normalize colour names, drop incomplete and duplicate rows, and scale and encode the features.

    ``is_test`` marks a 25% split stratified by colour. The scaler and encoders are fitted on the training split.
    """
    store = VersionedStore(spark, out_dir)
    stars = read_table(spark, data_dir, "stars")
    cleaned = stars.withColumn("colour", empty_to_null(F.lower(squeeze("star_color"))))
    normalized = cleaned.withColumn("colour", recode("colour", COLOUR_SPELLINGS))
    complete = (
        normalized.withColumn("star_color", F.col("colour"))
        .select(*KEY, *RECORD_COLUMNS)
        .dropna()
    )
    deduplicated = checkpoint(first_per_key(complete, RECORD_COLUMNS, "row_no"))
    store.report("star_missing_values", missing_values(stars))
    store.write_table(
        "star_colour_spellings",
        normalized.groupBy(F.col("star_color").alias("spelling"), "colour").count(),
    )
    store.report("star_repeats", summarize_duplicates(deduplicated, "copies"))

    split = stratified_split(deduplicated, KEY, "star_color", seed, test=0.25)
    df = checkpoint(
        split.select(*KEY, *RECORD_COLUMNS, (F.col("split") == "test").alias("is_test"))
    )
    train = df.filter("NOT is_test")
    scaler = Scaler.fit(train, NUMERIC_FEATURES, ["standard"])
    df = df.withColumns(
        {f"{name}_scaled": scaler.scaled(name, "standard") for name in NUMERIC_FEATURES}
    )
    df = OrdinalEncoder.fit(train, ["star_type"], "int").ordinal(
        df, {"star_type": "type_code"}
    )
    return OrdinalEncoder.fit(train, ["star_color"]).one_hot(
        df, {"star_color": "color_onehot"}
    )
