"""All layers of one warehouse folder under their names, readable from the first moment on.

:meth:`Warehouse.setup` makes every table and view known to the session; a table that holds nothing yet
reads as empty, with all its columns. Running it again changes no data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from complaintlake.operators import gold, ingest, silver
from complaintlake.operators.audit import AuditLog
from complaintlake.operators.bronze import BULK_PATH
from complaintlake.operators.contracts import FieldContract
from complaintlake.operators.monthly import SILVER, MonthlyTables, merge_load


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.silver = MonthlyTables(spark, f"{self.root}/silver", SILVER)

    def _stored(self, layer: str) -> DataFrame:
        try:
            return ingest.stored_rows(self.spark, self.root, layer)
        except AnalysisException:  # nothing stored yet
            return self.spark.createDataFrame([], ingest.STORED[layer]).drop("attempt")

    def tables(self) -> dict[str, DataFrame]:
        """Every table and view by its name, as it stands now."""
        textual, nontextual = self.silver.read("textual"), self.silver.read("nontextual")
        feedback = silver.unified_feedback(textual)
        return {
            "util.load_audit": AuditLog(self.spark, f"{self.root}/audit").current(),
            "bronze.feedback_raw": self._stored("bronze"),
            "bronze._rejects": self._stored("rejects"),
            "silver.feedback_textual": textual,
            "silver.feedback_nontextual": nontextual,
            "silver.feedback": feedback,
            "gold.feedback_daily_counts": gold.daily_counts(feedback),
            "gold.rating_distribution": gold.rating_distribution(feedback),
            "gold.daily_product_counts": gold.daily_product_counts(textual, nontextual),
            "gold.rag_source_textual": silver.rag_source(textual),
        }

    def setup(self) -> None:
        """Create or replace a session view for each table; dots in names become underscores."""
        for name, table in self.tables().items():
            table.createOrReplaceTempView(name.replace(".", "_"))

    def row_counts(self) -> DataFrame:
        """``name`` and ``rows`` of every table."""
        counts = [t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("name"), "rows") for n, t in self.tables().items()]
        out = counts[0]
        for c in counts[1:]:
            out = out.unionByName(c)
        return out

    def load(self, files: DataFrame, loads: DataFrame, contracts: list[FieldContract]) -> None:
        """Perform ``loads`` on landed CSV ``files`` and merge their rows into silver, in order of their start."""
        for r in loads.orderBy("started_at", "load_id").select("load_id", "load_path").collect():
            one = loads.where(F.col("load_id") == r["load_id"])
            if r["load_path"] == BULK_PATH:
                rows = ingest.bulk_ingest(self.spark, files, one, self.root)
                detail = silver.bulk_detail(rows, one)
            else:
                rows = ingest.contract_ingest(self.spark, files, one, contracts, self.root)
                detail = silver.stored_detail(rows, one)
            merge_load(self.silver, detail, one)
