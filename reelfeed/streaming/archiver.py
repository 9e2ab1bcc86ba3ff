"""Split the mixed bulk topic into one archive per source file name."""

import logging
import time

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfeed.functions.messages import archive_of_message
from reelfeed.sources.archives import REJECTED, ArchiveFolder
from reelfeed.streaming.runner import MicroBatch, Schedule, for_each_batch

logger = logging.getLogger(__name__)

# Maximum number of retries for a failed write, and the delay between attempts.
WRITE_RETRIES = 5
RETRY_DELAY_SECONDS = 2.0


def route_messages(messages_df: DataFrame) -> DataFrame:
    """Add ``archive_name`` based on each message's first record, falling back to ``rejected``."""
    archive_name = F.coalesce(archive_of_message("payload"), F.lit(REJECTED))
    return messages_df.withColumn("archive_name", archive_name)


def archive_messages(
    messages_df: DataFrame,
    archives: ArchiveFolder,
    schedule: Schedule,
    max_retries: int = WRITE_RETRIES,
    pause: float = RETRY_DELAY_SECONDS,
) -> None:
    """Append each raw message in the stream to its archive as a single line.

    No record schema is needed, so unknown fields and new file types are preserved. If a batch
    still cannot be written after the last retry, the job fails to avoid data loss.
    """

    def append_with_retry(batch: MicroBatch) -> None:
        for _ in range(max_retries):
            try:
                return archives.append(batch.rows, batch.tag)
            except (OSError, Py4JJavaError, PySparkException) as error:
                logger.warning(
                    "batch %d will be written again: %s", batch.number, error
                )
                time.sleep(pause)
        return archives.append(batch.rows, batch.tag)

    lines_df = route_messages(messages_df).select(
        "archive_name", F.col("payload").alias("line_text")
    )
    for_each_batch(lines_df, append_with_retry, schedule)
