"""The layered pipeline over one folder of landed tables, built lazily.

``Pipeline(spark, root)`` exposes every layer as a DataFrame property: contract-mapped
records, both bronze paths, the quarantine, both silver tables, the unified table and the
retrieval source. Each property is a lazy plan; nothing runs until an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from complaintlake.operators import bronze, records, silver
from complaintlake.operators.contracts import FieldContract, read_contracts
from complaintlake.session import use_utc
from complaintlake.sources.tables import Tables


class Pipeline:
    def __init__(self, spark: SparkSession, root: str, loads: DataFrame | None = None):
        """``loads`` restricts the loads that run (default: the whole load table)."""
        self.spark = use_utc(spark)
        self.root = root
        self.tables = Tables(spark, root)
        self.loads = self.tables.loads if loads is None else loads

    @cached_property
    def contracts(self) -> list[FieldContract]:
        return read_contracts(self.tables.contracts)

    def contract(self, name: str) -> list[FieldContract]:
        return [c for c in self.contracts if c.name == name]

    @cached_property
    def contract_records(self) -> DataFrame:
        return records.contract_records(self.tables.records, self.tables.files, self.contracts)

    @cached_property
    def contract_load_rows(self) -> DataFrame:
        return bronze.contract_load_rows(self.tables.records, self.tables.files, self.loads, self.contracts)

    @cached_property
    def contract_bronze(self) -> DataFrame:
        return bronze.contract_bronze(self.contract_load_rows)

    @cached_property
    def rejects(self) -> DataFrame:
        return bronze.ingest_rejects(self.contract_load_rows)

    @cached_property
    def bulk_load_rows(self) -> DataFrame:
        return bronze.bulk_load_rows(self.tables.records, self.loads)

    @cached_property
    def bulk_bronze(self) -> DataFrame:
        return bronze.bulk_bronze(self.bulk_load_rows, self.loads)

    @cached_property
    def bronze(self) -> DataFrame:
        return self.contract_bronze.unionByName(self.bulk_bronze)

    @cached_property
    def silver_detail(self) -> DataFrame:
        return silver.contract_detail(self.contract_load_rows).unionByName(
            silver.bulk_detail(self.bulk_bronze, self.loads)
        )

    @cached_property
    def silver_both(self) -> DataFrame:
        """Both silver tables in one frame, with a ``side`` column (one pass, one shuffle)."""
        return silver.replay_both(self.silver_detail, self.loads)

    @cached_property
    def silver_textual(self) -> DataFrame:
        return silver.side_of(self.silver_both, silver.TEXTUAL)

    @cached_property
    def silver_nontextual(self) -> DataFrame:
        return silver.side_of(self.silver_both, silver.NONTEXTUAL)

    @cached_property
    def unified(self) -> DataFrame:
        return silver.unified_feedback(self.silver_textual)

    @cached_property
    def rag_source(self) -> DataFrame:
        return silver.rag_source(self.silver_textual)
