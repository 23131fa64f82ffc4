"""Streaming jobs that filter or deduplicate reports and forward the full records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import NullType, StructType

from epitally.operators.filters import filter_equal
from epitally.operators.spans import compute_value_spans
from epitally.schemas import (
    CASE_REPORT_SCHEMA,
    CONTINENT,
    DEFAULT_CONTINENT,
    JOB_SCHEMA,
)
from epitally.sinks.sizing import DEFAULT_BATCH_SIZE, partition_for_write
from epitally.sources.conformed import InFilter
from epitally.sources.files import FileListing, StoredFile, make_range_reader
from epitally.sources.layouts import FileColumn, build_common_layout, get_type_kind
from epitally.sources.native import file_name
from epitally.sources.prefix import FileRules, build_inventory
from epitally.storage.filesystem import join_path
from epitally.storage.object_store import resolve_arrow_location
from epitally.streaming.job import StreamingJob, batch_label, read_inbox
from epitally.streaming.ledger import Ledger

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
# Metadata key that stores an inferred column's original name in the source files.
_STORED_AS = "stored_as"


class ContinentFilter(StreamingJob):
    """Streaming version of the filter job, for files with a fixed `schema`.

    Its only state is the list of processed files.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        work_dir: str,
        continent: str = DEFAULT_CONTINENT,
        schema: StructType = CASE_REPORT_SCHEMA,
    ):
        super().__init__(spark, inbox_dir, work_dir)
        self.continent = continent
        self.schema = schema
        self.output = join_path(work_dir, "filtered")

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.output)

    def _writers(self) -> Mapping[str, DataStreamWriter]:
        filtered_df = filter_equal(self._arrivals(), CONTINENT, self.continent)
        return {
            "filtered": filtered_df.writeStream.format("parquet").option(
                "path", self.output
            )
        }


class SchemaDriftFilter(StreamingJob):
    """Streaming version of the filter job, for files with schema drift.

    Streams the list of new files and reads each micro-batch the way the batch job does: the
    columns in `schema` plus any extra ones. A new column is null in rows written before it first
    appeared. Files that are corrupt, or incompatible with the types in `schema` and `if_present`,
    are recorded in the `set_aside` quarantine table. Spark does not report zero-byte files.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        work_dir: str,
        continent: str = DEFAULT_CONTINENT,
        schema: StructType = JOB_SCHEMA,
        if_present: StructType = StructType(),
    ):
        super().__init__(spark, inbox_dir, work_dir)
        self.continent, self.schema = continent, schema
        self.rules = FileRules(StructType([*schema, *if_present]), strict=False)
        self.filtered, self.set_aside = self._table("filtered"), self._table(
            "set_aside"
        )

    def result(self) -> DataFrame:
        return self.filtered.read(if_absent=self.schema)

    def _writers(self) -> Mapping[str, DataStreamWriter]:
        files_df = read_inbox(
            self.spark,
            self.inbox,
            StructType.fromDDL(_BINARY_FILE_SCHEMA),
            "binaryFile",
        )
        listing_df = files_df.select(file_name(files_df), "length")
        return {"filtered": listing_df.writeStream.foreachBatch(self._filter)}

    def _filter(self, files_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        if self.filtered.has_load(label):
            return
        files = [StoredFile(*row) for row in files_df.collect()]
        listing = FileListing(
            files,
            make_range_reader(*resolve_arrow_location(self.spark, self.inbox)),
            self.inbox,
        )
        inventory = build_inventory(listing.file_set(self.spark), self.rules)
        if inventory.n_set_aside and not self.set_aside.has_load(label):
            self.set_aside.append(inventory.set_aside.coalesce(1), label)

        layout = build_common_layout(
            [*self._learned_columns(), *inventory.columns], self.schema
        )
        df = inventory.read(InFilter(CONTINENT, [self.continent]), layout=layout)
        source_names = {
            index: column.name for column, index in layout.positions.items()
        }
        output_schema = StructType(list(self.schema))
        for index, field in enumerate(layout.schema):
            if index >= len(self.schema) and field.dataType != NullType():
                output_schema.add(
                    field.name,
                    field.dataType,
                    metadata={_STORED_AS: source_names[index]},
                )
        self.filtered.append(
            partition_for_write(df.to(output_schema), DEFAULT_BATCH_SIZE), label
        )

    def _learned_columns(self) -> list[FileColumn]:
        """Return the columns inferred so far. Their names are fixed and types can only widen."""
        return [
            FileColumn(
                field.metadata[_STORED_AS],
                get_type_kind(field.dataType),
                field.dataType.json(),
                True,
            )
            for field in self.result().schema
            if _STORED_AS in field.metadata
        ]


class ReportDeduplicator(StreamingJob):
    """Deduplicates reports by `report_id`, however often or late the duplicates arrive.

    IDs must never expire, so the output table serves as the deduplication state instead of a state
    store with one entry per report. Each micro-batch runs a regular batch anti-join, which also
    lets tasks deduplicate a heavily repeated report locally before the shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        work_dir: str,
        schema: StructType = CASE_REPORT_SCHEMA,
    ):
        super().__init__(spark, inbox_dir, work_dir)
        self.schema = schema
        self.delivered = Ledger(spark, join_path(work_dir, "delivered"))

    def result(self) -> DataFrame:
        return self.delivered.read(if_absent=self.schema)

    def _writers(self) -> Mapping[str, DataStreamWriter]:
        return {"delivered": self._arrivals().writeStream.foreachBatch(self._pass_on)}

    def _pass_on(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.dropDuplicates(["report_id"])
        spans = None
        if self.delivered.exists():
            spans = [
                span.without_repeats()
                for span in compute_value_spans(batch_df, "report_id")
            ]
            new_df = new_df.join(
                self.delivered.near(batch_df, spans), "report_id", "left_anti"
            )
        self.delivered.add(
            new_df.select(batch_df.columns), batch_label(batch_id), spans
        )
