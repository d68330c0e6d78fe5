"""Feed producer: publishes each raw CSV row to a topic as a timestamped JSON message.

The job runs two streaming queries. The intake query reads each new file once, in parallel, and
stages its rows in an outbox partitioned by step (one micro-batch of output). It writes a ticket
file with the row range of each step, and the sender query consumes one ticket per trigger.
This bounds the batch size regardless of file size and lets a restart resume mid-file.
"""

import json
import logging
from collections.abc import Collection
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.cells import is_decimal
from shelfline.functions.numbers import floor_div, is_finite
from shelfline.operators.events import encode, add_send_timestamp
from shelfline.operators.joins import broadcast_if_small
from shelfline.schema import TEXT_COLUMNS
from shelfline.sources.csv import (
    map_header_to_columns,
    get_header,
    infer_types,
    parse_data_records,
)
from shelfline.sources.folders import (
    list_child_names,
    exists,
    make_folder,
    read_text,
    write_text,
)
from shelfline.sources.records import split_records
from shelfline.sources.tables import collect_paths, stream_paths
from shelfline.sources.topic import Topic
from shelfline.streaming.job import start_stream
from shelfline.workspace import checkpoint_dataframe

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Pace:
    """Limits each micro-batch to ``rows_per_step`` rows, with ``every`` as the trigger interval.

    Without an interval, batches run back to back. Batches follow file order; ``in_order`` also
    sorts the rows within each batch. With ``watch``, the job keeps polling for new files.
    """

    rows_per_step: int = 10_000_000
    every: str | None = None
    in_order: bool = False
    watch: bool = False


@dataclass(frozen=True)
class PublishCounts:
    """Counts of source rows loaded across all runs and of messages sent by this run."""

    rows_loaded: int
    rows_sent: int


def publish_files(
    spark: SparkSession,
    source: str,
    topic: Topic,
    checkpoint_dir: str,
    rate_limit: Pace = Pace(),
    clock: Column | None = None,
    text_columns: Collection[str] = TEXT_COLUMNS,
) -> PublishCounts:
    """Publish the raw rows of the CSV file or directory ``source``.

    Field names come from the header and types are inferred from the files of the first run;
    ``text_columns`` always remain strings. This schema is saved in ``checkpoint_dir`` and never
    changes: later values that do not parse as their column's numeric type are sent as strings,
    and a different header raises an error.

    Rerunning with the same ``checkpoint_dir`` sends only the remaining rows. A failed send raises.
    """
    if rate_limit.rows_per_step < 1:
        raise ValueError("a step must hold at least one row")
    outbox, rows_sent = _Outbox(spark, checkpoint_dir, text_columns), 0
    make_folder(spark, outbox.tickets)

    def send_batch(_: DataFrame, batch_id: int) -> None:
        nonlocal rows_sent
        step = batch_id + 1
        messages_df = encode(
            add_send_timestamp(outbox.rows_of(step, rate_limit.in_order), clock)
        )
        topic.send(messages_df.withColumn("step", F.lit(step)), batch_column="step")
        start, end = outbox.note(f"tickets/{step}")
        rows_sent += end - start
        log.info("sent %d of %d rows", end, outbox.rows_loaded())

    intake = stream_paths(spark, source).writeStream.foreachBatch(
        lambda df, batch_id: outbox.take_in(
            collect_paths(df), batch_id, rate_limit.rows_per_step
        )
    )
    sender = stream_paths(
        spark, outbox.tickets, files_per_step=1
    ).writeStream.foreachBatch(send_batch)
    interval, queries = rate_limit.every or "0 seconds", []
    try:
        poll_interval = interval if rate_limit.watch else None
        queries.append(
            start_stream(spark, intake, f"{checkpoint_dir}/intake", poll_interval)
        )
        queries[0].processAllAvailable()
        queries.append(
            start_stream(spark, sender, f"{checkpoint_dir}/sender", interval)
        )
        queries[1].processAllAvailable()
        watching = rate_limit.watch
        while watching:
            watching = not any(query.awaitTermination(timeout=1) for query in queries)
    finally:
        for query in queries:
            query.stop()
    return PublishCounts(outbox.rows_loaded(), rows_sent)


@dataclass(frozen=True)
class _Outbox:
    """Staging area for outgoing rows, partitioned by step, with JSON metadata files."""

    spark: SparkSession
    folder: str
    text_columns: Collection[str]

    @property
    def tickets(self) -> str:
        return f"{self.folder}/tickets"

    def note(self, name: str, default=None):
        path = f"{self.folder}/{name}"
        return (
            json.loads(read_text(self.spark, path))
            if exists(self.spark, path)
            else default
        )

    def rows_loaded(self) -> int:
        batch_ids = filter(
            str.isdigit, list_child_names(self.spark, f"{self.folder}/loads")
        )
        return self._totals(max(map(int, batch_ids), default=-1))["rows"]

    def take_in(self, paths: list[str], batch_id: int, rows_per_step: int) -> None:
        """Ingest files, writing the rows first, then the load metadata, then the tickets."""
        previous = self._totals(batch_id - 1)
        load = self.note(f"loads/{batch_id}") or self._store(
            paths, previous, rows_per_step
        )
        self._write_note(f"loads/{batch_id}", load)
        starts = range(previous["rows"], load["rows"], load["step_rows"])
        for step, start in enumerate(starts, previous["steps"] + 1):
            self._write_note(
                f"tickets/{step}", [start, min(start + starts.step, starts.stop)]
            )

    def rows_of(self, step: int, in_order: bool) -> DataFrame:
        schema = self.note("layout")
        reader = self.spark.read.schema("place bigint, fields array<string>")
        df = reader.parquet(f"{self.folder}/outbox/step={step}")
        columns = map_header_to_columns(schema["header"])
        values = (
            _encode_cell(col, schema["types"][name]).alias(name)
            for name, col in columns.items()
        )
        return (df.orderBy("place") if in_order else df).select(*values)

    def _totals(self, batch_id: int) -> dict[str, int]:
        return self.note(f"loads/{batch_id}", {"rows": 0, "steps": 0})

    def _write_note(self, name: str, content) -> None:
        if not exists(self.spark, f"{self.folder}/{name}"):
            write_text(self.spark, f"{self.folder}/{name}", json.dumps(content))

    def _store(
        self, paths: list[str], previous: dict[str, int], step_rows: int
    ) -> dict[str, int]:
        schema = self.note("layout", {})
        records = split_records(self.spark, paths)
        header = schema.get("header") or get_header(records)
        if not header:
            return previous | {"step_rows": step_rows}
        df = checkpoint_dataframe(
            parse_data_records(records, header).select("file_path", "row_no", "fields")
        )
        rows_per_file = dict(sorted(df.groupBy("file_path").count().collect()))
        *file_offsets, row_count = accumulate(rows_per_file.values(), initial=0)
        offsets_table = pa.table(
            {"file_path": list(rows_per_file), "ahead": file_offsets}
        )
        offsets_df = self.spark.createDataFrame(
            offsets_table, "file_path string, ahead bigint"
        )
        row_index = F.col("ahead") + F.col("row_no") - 1
        step = previous["steps"] + 1 + floor_div(row_index, step_rows)
        (
            df.join(broadcast_if_small(offsets_df), "file_path")
            .select(row_index.alias("place"), "fields", step.alias("step"))
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(f"{self.folder}/outbox", "overwrite", partitionBy="step")
        )
        if row_count and not schema:
            raw_df = df.select(
                *(
                    col.alias(name)
                    for name, col in map_header_to_columns(header).items()
                )
            )
            types = infer_types(raw_df, self.text_columns)
            self._write_note("layout", {"header": header, "types": types})
        total_steps = previous["steps"] + len(range(0, row_count, step_rows))
        return {
            "rows": previous["rows"] + row_count,
            "steps": total_steps,
            "step_rows": step_rows,
        }


def _encode_cell(cell: Column, dtype: str) -> Column:
    """Cast a cell to ``dtype``, falling back to the raw string. ``12.0`` is a valid bigint."""
    if dtype == "string":
        return cell
    normalized = F.regexp_replace(cell, r"\.0*\z", "") if dtype == "bigint" else cell
    number = F.when(is_decimal(cell, non_finite=True), normalized.try_cast(dtype))
    finite = F.when(is_finite(number), number).cast("variant")
    return F.when(number.isNotNull(), finite).otherwise(cell.cast("variant"))
