"""Ingest trip CSV files into a validated edge table and a quarantine table that records each rejection reason."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators.tables import union_by_name
from edgeloom.runtime.skew import skew_safe_join
from edgeloom.runtime.snapshots import materialize, scoped
from edgeloom.sources.batch_table import BatchTable
from edgeloom.sources.dataset import SCHEMAS
from edgeloom.sources.files import read_typed_csv

STATUS_EXPR = """
CASE
    WHEN trip_id IS NULL OR logged_at IS NULL THEN 'missing_key'
    WHEN _is_superseded THEN 'superseded'
    WHEN start_station IS NULL OR end_station IS NULL OR start_time IS NULL OR end_time IS NULL THEN 'missing_field'
    WHEN end_time < start_time THEN 'bad_time'
    WHEN arrays_overlap(_unlisted, array(start_station, end_station)) THEN 'unknown_station'
    ELSE 'accepted'
END
"""


@dataclass(frozen=True)
class IngestedTrips:
    """Ingestion output: one ``src`` to ``dst`` row per accepted trip in ``edges``, all other versions in ``quarantine``."""

    edges: DataFrame
    quarantine: DataFrame


@scoped
def ingest_trips(
    spark: SparkSession,
    trips_path: str,
    stations: DataFrame,
    output_dir: str,
    **csv_options,
) -> IngestedTrips:
    """Rebuild the ``edges`` and ``quarantine`` tables under ``output_dir`` from all trip files.

    Each table is fully overwritten, so the job is idempotent and safe to rerun after an interruption.
    ``csv_options`` are passed to ``files.read_typed_csv``.
    """
    trips_snapshot = materialize(
        read_typed_csv(spark, trips_path, SCHEMAS["trips"], **csv_options)
    )
    classified_df = classify_versions(trips_snapshot.frame, stations).withColumn(
        "is_accepted", F.col("status") == "accepted"
    )
    versions_df = materialize(classified_df, split_by="is_accepted").frame
    trips_snapshot.discard()

    edges_table, quarantine_table = _get_output_tables(spark, output_dir)
    batch_id = 1 + max(
        table.last_batch or 0 for table in (edges_table, quarantine_table)
    )
    accepted_df = versions_df.where("is_accepted").drop("is_accepted", "status")
    quarantine_table.replace(
        versions_df.where("NOT is_accepted").drop("is_accepted"), batch_id
    )
    edges_table.replace(
        accepted_df.withColumnsRenamed({"start_station": "src", "end_station": "dst"}),
        batch_id,
    )
    return read_ingested(spark, output_dir)


def read_ingested(spark: SparkSession, output_dir: str) -> IngestedTrips:
    """Read both tables as of the last completed run. The edge table is written last, so it is the commit marker."""
    edges_table, quarantine_table = _get_output_tables(spark, output_dir)
    batch_id = edges_table.last_batch
    return IngestedTrips(edges_table.read(batch_id), quarantine_table.read(batch_id))


def classify_versions(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Deduplicate on ``trip_id`` and ``logged_at``, adding the row count ``copies`` and the first matching ``status``.

    Rows with a null key are deduplicated only if all columns match. The lookups for later versions and station
    names carry only the keys, so full rows are shuffled just once, together with the validation failures.
    """
    key_cols = ["trip_id", "logged_at"]
    row_struct = F.struct(*trips.columns)
    has_keys = F.col("trip_id").isNotNull() & F.col("logged_at").isNotNull()
    keyed_df = trips.select(
        *key_cols,
        F.when(~has_keys, row_struct).alias("keyless"),
        row_struct.alias("row"),
    )
    grouped = union_by_name(
        keyed_df, _find_invalid_versions(trips.where(has_keys), stations)
    ).groupBy(*key_cols, "keyless")
    validation_exprs = (
        "count(latest) > 0 AS _is_superseded",
        "collect_set(name) AS _unlisted",
    )
    deduped_df = grouped.agg(
        F.min("row").alias("row"),
        F.count("row").alias("copies"),
        *map(F.expr, validation_exprs),
    )
    deduped_df = deduped_df.select("row.*", "copies", "_is_superseded", "_unlisted")
    return deduped_df.select(
        *trips.columns, "copies", F.expr(STATUS_EXPR).alias("status")
    )


def _find_invalid_versions(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Find, in one pass, the keys of versions that are superseded (``latest``) or have an unknown station (``name``)."""
    key_cols = ["trip_id", "logged_at"]
    station_names_df = (
        stations.select("name").distinct().withColumn("is_listed", F.lit(True))
    )
    # The start endpoint represents the version, so keep the end endpoint only if its station name is unknown.
    endpoints_df = trips.selectExpr(
        *key_cols, "posexplode(array(start_station, end_station)) AS (end, name)"
    )
    endpoints_df = skew_safe_join(
        endpoints_df.where("end = 0 OR name IS NOT NULL"),
        station_names_df,
        "name",
        "left",
    )
    endpoints_df = endpoints_df.where("end = 0 OR is_listed IS NULL").selectExpr(
        *key_cols, "IF(is_listed, NULL, name) AS name"
    )

    time_range_df = trips.groupBy("trip_id").agg(
        F.min("logged_at").alias("first"), F.max("logged_at").alias("latest")
    )
    flagged_df = skew_safe_join(
        endpoints_df,
        time_range_df.where("first < latest").drop("first"),
        "trip_id",
        "left",
    )
    flagged_df = flagged_df.selectExpr(
        *key_cols, "IF(logged_at < latest, latest, NULL) AS latest", "name"
    )
    return flagged_df.where("latest IS NOT NULL OR name IS NOT NULL")


def _get_output_tables(
    spark: SparkSession, output_dir: str
) -> tuple[BatchTable, BatchTable]:
    return BatchTable(spark, f"{output_dir}/edges"), BatchTable(
        spark, f"{output_dir}/quarantine"
    )
