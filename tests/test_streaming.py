"""Test that each stream matches the batch result regardless of arrival order, even after a mid-batch crash."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pharmalake.quality.statements import render_statement
from pharmalake.streaming.inbox import Inbox
from pharmalake.streaming.labels import CURRENT_LABELS, follow_label_updates
from pharmalake.streaming.prices import LATEST_PRICES, follow_price_releases
from pharmalake.streaming.recalls import WEEKLY_RECALLS, follow_recall_reports
from tests.comparison import to_multiset, describe_differences, collect_multiset
from tests.label_walk import first, build_expected_label_results, parse_labels


class CrashingInbox(Inbox):
    """Inbox that fails after writing a batch but before Spark commits it, so the batch is replayed on restart."""

    def start(self, stream, warehouse, table, write_batch, mode="append"):
        def write_and_crash(batch_df):
            write_batch(batch_df)
            raise RuntimeError("crashed")

        return super().start(stream, warehouse, table, write_and_crash, mode)


@pytest.fixture
def stream(lake, rough_dir, tmp_path):
    def run(source: str, start_query):
        source_table = pq.read_table(f"{rough_dir}/{source}.parquet")
        shuffled_indices = random.Random(4).sample(
            range(len(source_table)), len(source_table)
        )
        inbox_dir = Path(tmp_path, "inbox")
        inbox_dir.mkdir()
        pq.write_table(
            source_table.take(shuffled_indices[::3]), inbox_dir / "1.parquet"
        )
        with pytest.raises(Exception, match="crashed"):
            start_query(
                lake.warehouse, CrashingInbox(str(inbox_dir))
            ).awaitTermination()
        pq.write_table(
            source_table.take(shuffled_indices[1::3] + shuffled_indices[:50]),
            inbox_dir / "2.parquet",
        )
        pq.write_table(
            source_table.take(shuffled_indices[2::3]), inbox_dir / "3.parquet"
        )
        start_query(
            lake.warehouse, Inbox(str(inbox_dir), files_per_batch=1)
        ).awaitTermination()
        return lake.warehouse

    return run


def test_latest_prices(stream, rough_database):
    actual_df = LATEST_PRICES.read(stream("nadac", follow_price_releases))
    assert not describe_differences(
        actual_df, rough_database.sql(render_statement("newest_prices"))
    )


def test_weekly_recalls(stream, rough_database):
    actual_df = stream("recall_reports", follow_recall_reports).read(WEEKLY_RECALLS)
    assert not describe_differences(
        actual_df, rough_database.sql(render_statement("weekly_recalls"))
    )


def test_current_labels(stream, rough_dir):
    documents = pq.read_table(f"{rough_dir}/label_documents.parquet").to_pydict()
    labels = parse_labels(dict(zip(documents["zip_file"], documents["xml_content"])))
    label_ndcs = build_expected_label_results(labels)["label_ndcs"]
    versions = {
        label: int(first(root, "versionNumber/@value") or -1)
        for label, root in labels.items()
    }
    latest_by_set_id = {}
    for label in sorted(labels, key=lambda label: (versions[label], label)):
        ndcs = sorted({row[4] for row in label_ndcs if row[:2] == label} - {None})
        version = versions[label] if versions[label] >= 0 else None
        latest_by_set_id[label[1]] = (
            label[1],
            label[0],
            version,
            first(labels[label], "id/@root"),
            ndcs,
        )
    latest_by_set_id.pop("", None)
    assert collect_multiset(
        CURRENT_LABELS.read(stream("label_documents", follow_label_updates))
    ) == to_multiset(latest_by_set_id.values())
