"""The lake's ``speed`` layer: the tables maintained by streaming jobs.

They can be read at any time, including from another application while a job is running. Mention
counts are versioned by *edition*, one for each combination of keys, watermarks and model used to
compute them. Reads default to the most recently activated edition.
"""

from pyspark.sql.functions import asc_nulls_last, desc

from mentionrank.operators.counts import newest_first
from mentionrank.operators.replies import latest_first
from mentionrank.sources import files, schemas
from mentionrank.sources.datasets import PublishedTable, SnapshotTable
from mentionrank.sources.lake import Lake
from mentionrank.streaming.tables import UpsertTable


class SpeedLayer:
    """A lake's streaming tables. Counts only increase, so upserts treat the highest as the latest."""

    def __init__(self, lake: Lake):
        self._lake = lake
        make_table = self._at

        self.posts = make_table(SnapshotTable, "posts", schemas.LANDED_POST)
        self.rejected_posts = make_table(
            SnapshotTable, "rejected_posts", schemas.LANDED_POST
        )

        self.latest_counts = make_table(
            UpsertTable,
            "latest_counts",
            schemas.REPORTED_COUNT,
            keys=["request_url"],
            order=newest_first(),
        )
        self.reported_buckets = make_table(
            UpsertTable,
            "reported_buckets",
            schemas.REPORTED_BUCKET,
            keys=["request_url", "start_date"],
            order=[*latest_first(), desc("pos")],
        )
        self.retries = make_table(SnapshotTable, "retries", schemas.ROUTED_REPLY)
        self.dead_letters = make_table(
            SnapshotTable, "dead_letters", schemas.ROUTED_REPLY
        )
        self.traffic = make_table(SnapshotTable, "traffic", schemas.TRAFFIC)
        self.message_states = make_table(
            UpsertTable,
            "message_states",
            schemas.MESSAGE_STATE,
            keys=["message_id"],
            order=[asc_nulls_last("answered_at"), "response_id"],
        )

    def hourly_buckets(self, edition: str | None = None) -> UpsertTable:
        """Return the table of hourly mention counts per key."""
        path = self._edition("hourly_buckets", edition)
        order = [desc("post_count")]
        keys = ["query", "start_date"]
        return self._at(
            UpsertTable, path, schemas.HOURLY_BUCKET, keys=keys, order=order
        )

    def rolling_rankings(self, edition: str | None = None) -> PublishedTable:
        """Return the table of top keys for the seven-day window ending at each midnight."""
        return self._at(
            PublishedTable,
            self._edition("rolling_rankings", edition),
            schemas.ROLLING_RANK,
        )

    def deltas(self, edition: str | None = None) -> UpsertTable:
        """Return the table of mention counts since the watermarks."""
        path = self._edition("deltas", edition)
        return self._at(
            UpsertTable, path, schemas.DELTA, keys=["query"], order=[desc("delta")]
        )

    def classified_counts(self, edition: str | None = None) -> UpsertTable:
        """Return the table of mention counts broken down by the post classifier's prediction."""
        path = self._edition("classified_counts", edition)
        schema = schemas.CLASSIFIED_COUNT
        return self._at(
            UpsertTable, path, schema, keys=["query"], order=[desc("mentions")]
        )

    def begin(self, table: str, edition: str) -> str:
        """Make ``edition`` the default for readers of ``table`` and return its checkpoint name."""
        path = self._edition(table, edition)
        if path != self._edition(table, None):
            spark = self._lake.spark
            log_dir = self._log(table)
            files.write_marker(
                spark, log_dir, f"{len(files.entries(spark, log_dir)):08d}-{edition}"
            )
        return path

    def _edition(self, table: str, edition: str | None) -> str:
        if edition is None:
            markers = files.entries(self._lake.spark, self._log(table))
            edition = markers[-1].partition("-")[2] if markers else "none"
        return f"{table}/{edition}"

    def _log(self, table: str) -> str:
        return f"{self._lake.root}/speed/{table}/editions"

    def _at(self, table_cls, path: str, schema: schemas.Schema, **options):
        return table_cls(
            self._lake.spark, f"{self._lake.root}/speed/{path}", schema, **options
        )
