"""A resumable forecast run that commits its results per chunk, so a failure loses at most one chunk of work."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, least, lit, try_divide

from panelcast.functions.noise import uniform_draw
from panelcast.layout import DEFAULT_HORIZON, DEFAULT_SEED, Layout
from panelcast.operators import arima
from panelcast.sources.tables import write_table
from panelcast.sources.workspace import Folder

log = logging.getLogger(__name__)


class ResumableForecastRun:
    """A forecast run that keeps its state under a root folder and can be resumed across attempts.

    The first attempt snapshots the panel, partitioned into chunks of whole series. Later attempts read that snapshot,
    so the result matches an uninterrupted run even if the source changes. A chunk's output is committed only once it
    is marked as done; partial output is ignored and overwritten by the next attempt.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: Layout,
        horizon: int = DEFAULT_HORIZON,
        chunks: int = 16,
    ):
        self.spark = spark
        self.layout = layout
        self.horizon = horizon
        self.chunks = chunks
        folder = Folder(spark, root)
        self.input = folder / "panel-copy"
        self.output = folder / "output"
        self.attempts = folder / "attempts"

    def start(self, panel: DataFrame, max_chunks: int | None = None) -> int:
        """Forecast the pending chunks, up to `max_chunks` if given, and return the number remaining."""
        if not self.input.is_marked("DONE"):
            self._split(panel)
        if not self.input.is_marked(f"HORIZON_{self.horizon}"):
            raise ValueError(
                f"The run in {self.input.path} was begun with a horizon other than {self.horizon}"
            )
        pending = [
            chunk
            for chunk in self.input.subfolders()
            if not (self.output / chunk.name).is_marked("DONE")
        ]
        if not pending:
            return 0

        attempt = len(self.attempts.subfolders()) + 1
        (self.attempts / str(attempt)).mark("STARTED")
        for chunk in pending[:max_chunks]:
            chunk_panel = self.spark.read.schema(panel.schema).parquet(chunk.path)
            output = self.output / chunk.name
            forecasts = arima.forecast(chunk_panel, self.layout, self.horizon)
            write_table(forecasts.withColumn("attempt", lit(attempt)), output.path)
            output.mark("DONE")
            pending.remove(chunk)
            log.info(
                "Attempt %d stored %s; %d chunks are left",
                attempt,
                chunk.name,
                len(pending),
            )
        return len(pending)

    def forecasts(self) -> DataFrame:
        """Return the forecasts committed so far, each with the `attempt` that wrote it."""
        completed_paths = [
            folder.path
            for folder in self.output.subfolders()
            if folder.is_marked("DONE")
        ]
        if not completed_paths:
            raise LookupError(f"No chunk has been finished in {self.output.path}")
        return self.spark.read.parquet(*completed_paths)

    def _split(self, panel: DataFrame) -> None:
        """Partition the panel into equal-width buckets of the observed hash range, so two series yield two chunks."""
        key_hash = uniform_draw(DEFAULT_SEED, *self.layout.keys)
        min_hash, max_hash = panel.agg(F.min(key_hash), F.max(key_hash)).first()
        scaled_hash = coalesce(
            try_divide(key_hash - lit(min_hash), lit(max_hash) - lit(min_hash)),
            lit(0.0),
        )
        chunked = panel.withColumn(
            "chunk", least(floor(scaled_hash * self.chunks), lit(self.chunks - 1))
        )
        chunked.write.mode("overwrite").partitionBy("chunk").parquet(self.input.path)
        # An empty panel writes no partitions, so create one to ensure the run still produces an empty result.
        (self.input / "chunk=0").mark("FIRST")
        self.input.mark(f"HORIZON_{self.horizon}")
        self.input.mark("DONE")
