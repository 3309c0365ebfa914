"""The internal representation of the documents table shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import require_columns
from edgeloom.llm.expressions import record

MAX_DOC_ID = 2**63 - 1
DOCUMENT_KEY_SCHEMA = "_doc struct<id: long, version: long>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 bytes replaced by U+FFFD, for use in Python workers."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


class Corpus:
    """A documents table whose passthrough columns are aliased to avoid collisions with intermediate columns.

    ``rows`` also has the non-null key ``_doc``. Its ``id`` field orders the documents, and its
    ``version`` field distinguishes different texts that share an id.
    """

    def __init__(self, documents: DataFrame):
        require_columns(documents, "documents", "doc_id", "text")
        self._names = {
            name if name in ("doc_id", "text") else f"_own_{index}": name
            for index, name in enumerate(documents.columns)
        }
        self._id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))
        self._version = F.xxhash64("text")
        self.rows = documents.toDF(*self._names).withColumn(
            "_doc", record(id=self._id, version=self._version)
        )
        self.other_columns = [name for name in self._names if name != "text"]

    def texts(self) -> DataFrame:
        """Select only ``_doc`` and a non-null ``text``."""
        return self.rows.select("_doc", text_or_empty().alias("text"))

    def with_facts(self, annotations_df: DataFrame, how: str = "left") -> DataFrame:
        """Join the input rows to ``annotations_df`` on the document key ``_doc``.

        The key is not included as a shuffled column, so several such joins in one plan can reuse one exchange.
        """
        join_condition = (self._id == F.col("_doc.id")) & (
            self._version == F.col("_doc.version")
        )
        return self.rows.drop("_doc").join(annotations_df, join_condition, how)

    def restore(self, df: DataFrame, *added_columns: str) -> DataFrame:
        """Select the input columns under their original names, followed by ``added_columns``."""
        input_columns = [
            F.col(alias).alias(name)
            for alias, name in self._names.items()
            if name.lower() not in added_columns
        ]
        return df.select(*input_columns, *added_columns)
