"""Streaming ingestion of CSV extracts into staging."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bookgauge.operators.totals import figures, totals
from bookgauge.plans.star import STAGED_COLUMNS, stage
from bookgauge.schema import build_schema_ddl
from bookgauge.session import run_concurrently
from bookgauge.sources.batches import BatchPartitionedTable
from bookgauge.sources.deliveries import REJECTS_SCHEMA, CsvFormat, read_deliveries
from bookgauge.sources.warehouse import Warehouse
from bookgauge.streaming.job import StreamJob


class CsvIngest(StreamJob):
    """Appends valid CSV records to `live_staging` and rejected records to `live_rejects`.

    The input from `read_file_path_stream` contains only paths, at most `files_per_batch` per batch.
    The files are loaded with the batch reader, so a large file is still split across many tasks.
    """

    name = "csv_ingest"

    def __init__(
        self, warehouse: Warehouse, csv_format: CsvFormat = CsvFormat()
    ) -> None:
        super().__init__(warehouse)
        self._format = csv_format
        staging_schema = f"{build_schema_ddl(STAGED_COLUMNS)}, file_name string"
        self.staging = BatchPartitionedTable(warehouse, "live_staging", staging_schema)
        self.rejects = BatchPartitionedTable(warehouse, "live_rejects", REJECTS_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        files = batch_df.collect()
        if not files:
            return
        paths = [file.path for file in files]
        parsed = read_deliveries(
            self.warehouse.spark, files[0].folder, self._format, only=paths
        )
        staged_df = stage(parsed.loaded, keep=["file_name"])
        run_concurrently(
            self.warehouse.spark,
            [
                lambda: self.staging.write_once(batch_id, lambda: staged_df),
                lambda: self.rejects.write_once(batch_id, lambda: parsed.rejected),
            ],
        )

    def result(self) -> DataFrame:
        """Return the account count, total balance and total net flow by file and risk tier."""
        group_cols = ("file_name", "risk_tolerance")
        metric_cols = figures("accounts", "total_balance", "total_net_flow")
        return totals(self.staging.read(), group_cols).select(*group_cols, *metric_cols)
