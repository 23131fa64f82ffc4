"""Tables that store permanent per-report state for streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.operators.filters import filter_by_key_ranges
from epitally.operators.spans import Span, partition_by_range
from epitally.storage.published import PublishedTable


class Ledger(PublishedTable):
    """A published table whose files each hold one sorted range of report ids.

    A batch thus reads only the ranges that its own ids fall into, however old some of them are.
    """

    # Compact the table into a single load once it has more loads than this.
    max_loads = 30

    def add(
        self, df: DataFrame, load: str, spans: Sequence[Span] | None = None
    ) -> None:
        """Append `df`, unless this load has already been committed.

        Optional `spans` covering its report IDs guide the range partitioning into files.
        """
        if not self.has_load(load):
            self.append(_partition_by_id_range(df, spans), load)
        if len(self.current_folders()) > self.max_loads:
            self.replace(_partition_by_id_range(self.read()))

    def near(
        self, batch_df: DataFrame, spans: Sequence[Span] | None = None
    ) -> DataFrame:
        """Return rows in the report ID ranges of `batch_df`, which may include neighboring IDs.

        If the `spans` of those IDs are provided, `batch_df` is not scanned.
        """
        return filter_by_key_ranges(self.read(), batch_df, "report_id", spans)


def _partition_by_id_range(
    df: DataFrame, spans: Sequence[Span] | None = None
) -> DataFrame:
    # Including revision_id splits a skewed report with many revisions across files.
    sort_keys = [name for name in ("report_id", "revision_id") if name in df.columns]
    partitioned_df = partition_by_range(df, sort_keys, spans)
    if "revision_id" not in sort_keys:
        return partitioned_df.sortWithinPartitions(*sort_keys)
    # Nulls sort first, so revisions precede reports and a scan for either skips the other's pages.
    id_if_report = F.when(F.col("revision_id").isNull(), F.col("report_id"))
    return partitioned_df.sortWithinPartitions(id_if_report, *sort_keys)
