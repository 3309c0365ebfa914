"""Live tables built from the stream of links between people."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edgeloom.streaming.live_table import LiveTable, deduplicate_stream


class FollowerCounts(LiveTable):
    """Distinct follower and followed counts per person ``id``.

    Links with a null or unknown endpoint are quarantined, regardless of relationship type.
    """

    def __init__(self, spark: SparkSession, folder: str, people: DataFrame):
        super().__init__(spark, folder)
        self._people = people

    def changes(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream.where("relationship = 'follow' AND src != dst").select("src", "dst")
        )

    def to_rows(self, changes: DataFrame) -> DataFrame:
        # Null out invalid links instead of filtering: an inner join may skip reading the batch, losing its state update.
        masked = self._checked(changes).selectExpr(
            *(f"IF(reason IS NULL, {col}, NULL) {col}" for col in ("src", "dst"))
        )
        return masked.selectExpr(
            "stack(2, dst, 1L, 0L, src, 0L, 1L) AS (id, follower_count, followed_count)"
        ).dropna()

    def merge(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("id").agg(
            *(F.sum(name).alias(name) for name in ("follower_count", "followed_count"))
        )

    def start(self, stream: DataFrame, **trigger) -> list[StreamingQuery]:
        writer = (
            self._checked(stream)
            .where("reason IS NOT NULL")
            .writeStream.format("parquet")
        )
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/quarantine-checkpoint"
        )
        quarantine_query = (writer.trigger(**trigger) if trigger else writer).start(
            f"{self.folder}/quarantine"
        )
        return [*super().start(stream, **trigger), quarantine_query]

    def quarantine(self) -> DataFrame:
        """Return the quarantined links, each with its rejection ``reason``."""
        return self.spark.read.parquet(f"{self.folder}/quarantine")

    def _checked(self, links: DataFrame) -> DataFrame:
        joined = links
        for col in ("src", "dst"):
            joined = joined.join(
                self._people.selectExpr(f"id AS {col}", f"true AS {col}_known"),
                col,
                "left",
            )
        reason_sql = (
            "CASE WHEN src IS NULL OR dst IS NULL THEN 'null_end' "
            "WHEN src_known IS NULL OR dst_known IS NULL THEN 'unknown_end' END AS reason"
        )
        return joined.select(*links.columns, F.expr(reason_sql))


class MutualPairs(LiveTable):
    """Pairs (``low_id``, ``high_id``) linked in both directions, with the ``mutual_since`` timestamp.

    The state holds the earliest timestamp per direction, so late data can only move ``mutual_since`` earlier.
    """

    def changes(self, stream: DataFrame) -> DataFrame:
        links = stream.where("src != dst AND created_at IS NOT NULL")
        pairs = links.groupBy(
            F.least("src", "dst").alias("low_id"),
            F.greatest("src", "dst").alias("high_id"),
        ).agg(
            F.expr("min(IF(src < dst, created_at, NULL)) AS upwards"),
            F.expr("min(IF(src > dst, created_at, NULL)) AS downwards"),
        )
        return pairs.dropna().select(
            "low_id",
            "high_id",
            F.greatest("upwards", "downwards").alias("mutual_since"),
        )

    def merge(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("low_id", "high_id").agg(
            F.min("mutual_since").alias("mutual_since")
        )
