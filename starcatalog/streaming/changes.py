"""The current-title table kept up to date from the change feed as a stream.

Each micro-batch is merged into the table as a feed of its own (see ``starcatalog.plans.title_table``).
The table knows the newest change of every title, deletes included. So a late change older than that
does nothing, a deleted title is not revived by an older change, and a batch that is repeated after a
stop leaves the table as it is, whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starcatalog.plans import title_table


def start(changes_stream: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start merging the change feed into the table, which must be loaded. Progress lives in
    ``checkpoint_dir``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        title_table.merge_changes(batch, table_dir)

    writer = changes_stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
