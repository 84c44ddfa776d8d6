"""Loading landed CSV files continuously, each file exactly once.

``landed_files`` rows arrive as a stream (in landing order); the file text is
looked up in ``landed_lines``, best stored by landing day
(``daybook.sources.landing_days``), so that a batch reads only its own days. Every micro-batch runs the same load as the
batch job (``daybook.plans.ingest.load_batch``) under the run id
``batch-<id>``: typed energy and sales rows, quarantined lines and rejected
files are written first and the ledger last. The ledger skips a file id that
an earlier run already loaded, and a replayed micro-batch rewrites its own
run, so a restart neither loses nor doubles a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daybook.plans import ingest
from daybook.sources.ledger import LoadLedger


def start_landed_stream(files: DataFrame, lines: DataFrame, root: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start loading from a streaming DataFrame of ``landed_files`` rows and a static ``landed_lines``."""
    ledger = LoadLedger(files.sparkSession, root)

    def load(batch: DataFrame, batch_id: int) -> None:
        ingest.load_batch(ledger, batch.dropDuplicates(["file_id"]), lines, f"batch-{batch_id:012d}")

    writer = (files.writeStream.foreachBatch(load)
              .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def landed_tables(files: DataFrame, root: str) -> ingest.LandedTables:
    """The committed outputs of the stream so far."""
    return ingest.committed_tables(LoadLedger(files.sparkSession, root))
