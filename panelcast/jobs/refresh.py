"""Incremental refresh of the store panel: each run reads only the invoice lines loaded since the previous run.

Under the job's root folder, panel/current is the stored panel. totals/ holds the weekly totals of all stores,
including inactive ones because they may become active again, and spans/ holds each store's first and last week. A run
processes only the store-weeks that have new lines and those that, according to the spans, enter or leave the panel.

Each run writes its panel changes to a folder under loads/, named after its load-time high watermark. A load is
committed once it is marked as planned; from then on, applying its changes is idempotent.

`loaded_at` must be the time a row became visible: a row that arrives at or behind the watermark is never processed.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    sequence,
    size,
    when,
)

from panelcast.functions.dates import timestamp
from panelcast.functions.frames import build_date_filter, null_safe_join
from panelcast.functions.numbers import null_to_zero
from panelcast.layout import NOISE_COLUMN, DEFAULT_SEED, STORE_LAYOUT
from panelcast.operators.invoices import weekly_sales
from panelcast.operators.weekly import build_feature_panel, panel_bounds, with_features
from panelcast.sources.change_log import ChangeLog
from panelcast.sources.stored_table import StoredTable, quarter_partition
from panelcast.sources.tables import SCHEMAS, empty_table, write_table
from panelcast.sources.workspace import Folder, materialize
from panelcast.streaming.weekly_totals import upsert_totals, totals_table

STORE_WEEK_KEYS = ("store_number", "date")
CHANGES_SCHEMA = f"{SCHEMAS['store_weeks']}, old_sales double"
SPANS_SCHEMA = "store_number bigint, first_week date, last_week date"
_LOAD_NAME_FORMAT = "through-%Y%m%dT%H%M%S.%f"


class PanelStore:
    """An incrementally maintained weekly panel that matches a full rebuild, even with late-arriving invoice lines."""

    def __init__(self, spark: SparkSession, root: str, seed: int = DEFAULT_SEED):
        self.spark, self.seed = spark, seed
        self.loads = Folder(spark, root) / "loads"
        self.totals = totals_table(spark, f"{root}/totals")
        self.spans = ChangeLog(spark, f"{root}/spans", SPANS_SCHEMA, STORE_LAYOUT.keys)
        self.panel = StoredTable(
            spark,
            f"{root}/panel",
            SCHEMAS["store_weeks"],
            STORE_WEEK_KEYS,
            quarter_partition(),
        )

    def loaded_through(self) -> datetime | None:
        """Return the load-time high watermark, or None before the first refresh."""
        planned = self._planned_loads()
        return (
            datetime.strptime(planned[-1].name, _LOAD_NAME_FORMAT) if planned else None
        )

    def refresh(self, lines: DataFrame, through: datetime | None = None) -> DataFrame:
        """Ingest new lines loaded up to `through` (all by default) and return the changes to the panel's sales.

        Each store-week whose sales changed has a `change_type` of 'insert', 'update' or 'delete', along with
        its `old_sales` and `new_sales`.
        """
        planned = self._planned_loads()
        for load in planned[-1:]:
            self._apply(load)
        watermark = self.loaded_through()
        new_lines = (
            lines
            if watermark is None
            else lines.filter(col("loaded_at") > timestamp(watermark))
        )
        through = through or new_lines.agg(F.max("loaded_at")).first()[0]
        if through is None or (watermark is not None and through <= watermark):
            return _build_change_report(empty_table(self.spark, CHANGES_SCHEMA))

        load = self.loads / through.strftime(_LOAD_NAME_FORMAT)
        self._plan(
            load, len(planned), new_lines.filter(col("loaded_at") <= timestamp(through))
        )
        self._apply(load)
        return _build_change_report(self._changes(load))

    def _planned_loads(self) -> list[Folder]:
        return [load for load in self.loads.subfolders() if load.is_marked("PLANNED")]

    def _plan(self, load: Folder, batch_id: int, lines: DataFrame) -> None:
        """Merge the lines into the totals and spans as batch `batch_id`, and stage the resulting panel changes."""
        new_sales = materialize(weekly_sales(lines))
        upsert_totals(self.totals, batch_id, new_sales)
        stored_spans = null_safe_join(
            self.spans.read(batch_id - 1), new_sales, STORE_LAYOUT.keys, "left_semi"
        )
        spans = stored_spans.union(
            new_sales.select("store_number", "date", "date")
        ).groupBy("store_number")
        bounds = F.min("first_week").alias("first_week"), F.max("last_week").alias(
            "last_week"
        )
        self.spans.write(batch_id, spans.agg(*bounds))

        if batch_id == 0:
            changes = build_feature_panel(
                new_sales, STORE_LAYOUT.keys, self.seed
            ).withColumn("old_sales", lit(None).cast("double"))
        else:
            changes = self._differences(
                materialize(self._affected_weeks(batch_id, new_sales)), batch_id
            )
        write_table(changes, f"{load.path}/changes")
        load.mark("PLANNED")

    def _affected_weeks(self, batch_id: int, new_sales: DataFrame) -> DataFrame:
        """Return store-weeks that enter the panel, leave it or have new lines; `belongs` flags those now in it."""
        old_spans = self.spans.read(batch_id - 1)
        new_spans = self.spans.read(batch_id)
        old_weeks = _panel_weeks(old_spans, "was_last")
        new_weeks = _panel_weeks(new_spans, "last_week")
        updated_weeks = new_sales.groupBy("store_number").agg(
            collect_list("date").alias("touched")
        )
        stores = null_safe_join(
            new_spans,
            old_spans.selectExpr("store_number", "last_week AS was_last"),
            STORE_LAYOUT.keys,
            "left",
        )
        added_or_removed = concat(
            array_except(new_weeks, old_weeks), array_except(old_weeks, new_weeks)
        )
        is_active = size(new_weeks) > 0
        weeks = array_union(
            added_or_removed, coalesce(when(is_active, col("touched")), array())
        )
        stores = null_safe_join(stores, updated_weeks, STORE_LAYOUT.keys, "left")
        return stores.select(
            "store_number", explode(weeks).alias("date"), is_active.alias("belongs")
        )

    def _differences(self, affected: DataFrame, batch_id: int) -> DataFrame:
        """Recompute the affected rows from the totals and return those that differ from the stored panel."""
        date_filter = build_date_filter(affected)
        rows = null_safe_join(
            affected,
            self.totals.read(batch_id, date_filter).drop("n_lines"),
            STORE_WEEK_KEYS,
            "left",
        )
        rows = with_features(
            rows, STORE_LAYOUT.keys, self.seed, share_noise=col("total_sales").isNull()
        )
        rows = rows.withColumn(
            "total_sales", when(col("belongs"), null_to_zero("total_sales"))
        )
        stored = self.panel.read(near=affected).filter(date_filter)
        old_rows = stored.selectExpr(
            *STORE_WEEK_KEYS, "total_sales AS old_sales", f"{NOISE_COLUMN} AS old_noise"
        )
        joined = null_safe_join(rows, old_rows, STORE_WEEK_KEYS, "left")
        return joined.filter(
            f"NOT (total_sales <=> old_sales AND {NOISE_COLUMN} <=> old_noise)"
        ).drop("old_noise", "belongs")

    def _apply(self, load: Folder) -> None:
        if not load.is_marked("APPLIED"):
            self.panel.upsert(
                self._changes(load), is_deletion=col("total_sales").isNull()
            )
            load.mark("APPLIED")

    def _changes(self, load: Folder) -> DataFrame:
        return self.spark.read.schema(CHANGES_SCHEMA).parquet(f"{load.path}/changes")


def _panel_weeks(spans: DataFrame, last_week_column: str) -> Column:
    """Return an array of all panel weeks if the store's last week is the latest in `spans`, otherwise an empty one."""
    start, end = panel_bounds(spans, "first_week", "last_week")
    return when(
        col(last_week_column) == end, sequence(start, end, expr("INTERVAL 7 DAYS"))
    ).otherwise(array())


def _build_change_report(changes: DataFrame) -> DataFrame:
    return changes.filter("NOT total_sales <=> old_sales").selectExpr(
        *STORE_WEEK_KEYS,
        "CASE WHEN old_sales IS NULL THEN 'insert' WHEN total_sales IS NULL THEN 'delete' ELSE 'update' END "
        "AS change_type",
        "old_sales",
        "total_sales AS new_sales",
    )
