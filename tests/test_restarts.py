"""Test that streaming results are independent of restarts and micro-batch boundaries."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from reelfeed.sinks.tables import Table
from reelfeed.sources.dataset import load_table
from reelfeed.sources.replay import replay
from reelfeed.sources.topics import FolderTopic
from reelfeed.streaming import queries
from reelfeed.streaming.runner import Schedule
from reelfeed.streaming.updates import recover_bare_messages
from reelfeed.workspace import Live
from tests.support import collect_sorted_rows, texts


@pytest.fixture
def live(spark, awkward_dir, folder) -> Live:
    """Split updates that arrived together across batches and replay bulk batches in reverse."""
    batch_exprs = {
        "rating_updates": F.ntile(3).over(Window.orderBy("received_at", "update_id")),
        "update_messages": F.pmod("offset_no", F.lit(3)),
        "bulk_messages": (F.col("batch_no") < 9).cast("int"),
    }
    streams = {
        name: replay(load_table(spark, awkward_dir, name), batch_expr, folder / name)
        for name, batch_expr in batch_exprs.items()
    }
    return Live(folder / "job", streams, interval=None)


def test_quarantine_stores_rejected_updates_unchanged(spark, awkward_dir, live):
    verdicts_df = queries.stream_validate_updates(spark, awkward_dir, live)
    updates_df = load_table(spark, awkward_dir, "rating_updates")
    rejected_df = verdicts_df.filter("verdict <> 'accepted'").select(
        "update_id", "verdict"
    )
    quarantine_df = Table(spark, live.folder / "quarantine").read()
    expected_df = updates_df.join(rejected_df, "update_id")
    assert collect_sorted_rows(
        quarantine_df, *expected_df.columns
    ) == collect_sorted_rows(expected_df)


def test_recovery_can_publish_to_its_source_topic(spark, folder):
    topic = FolderTopic(spark, folder / "topic")
    ledger = Table(spark, folder / "ledger")
    bare_payload = '{"tconst": "t1", "extra": 1}'
    topic.publish(texts(spark, "payload", bare_payload))

    for _ in range(3):
        recover_bare_messages(
            topic.follow(), topic, ledger, Schedule.once(folder / "progress")
        )

    wrapped_payload = f'{{"batch_size":1,"records":[{bare_payload}]}}'
    assert collect_sorted_rows(topic.read(), "payload") == [
        (wrapped_payload,),
        (bare_payload,),
    ]
