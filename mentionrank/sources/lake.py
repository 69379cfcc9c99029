"""Data lake layout for job outputs.

The lake has three zones: ``extracted`` for ingested data, ``transformed`` for derived data, and
``main`` for serving. ``work`` holds the queues between jobs, and ``quarantine`` holds rejected
records. Streaming jobs also write to the ``speed`` zone and ``checkpoints``.
"""

from pyspark.sql import SparkSession

from mentionrank.session import new_scratch_path
from mentionrank.sources import schemas
from mentionrank.sources.datasets import (
    AppendOnlyTable,
    PublishedTable,
    PublishedModel,
    SnapshotTable,
)
from mentionrank.sources.exchange import FileExports, JsonExports, PublishedCsv


class Lake:
    """The datasets under ``root``, which defaults to a new scratch path in the shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "lake")

        def make_table(table_cls, path, schema):
            return table_cls(spark, f"{self.root}/{path}", schema)

        self.product_pages = make_table(
            SnapshotTable, "extracted/product_pages", schemas.PAGE_CAPTURE
        )
        self.isbns = make_table(JsonExports, "extracted/isbns", {"isbn": "string"})
        self.metadata = make_table(
            SnapshotTable, "extracted/metadata", schemas.BOOK_RECORD
        )
        self.additions = make_table(
            SnapshotTable, "extracted/additions", schemas.ADDED_RECORD
        )
        self.metadata_files = make_table(
            FileExports, "extracted/metadata_files", {"body": "string"}
        )
        self.master = make_table(
            PublishedTable, "extracted/master", {**schemas.BOOK, "outcome": "string"}
        )
        self.latest_pack_counts = make_table(
            PublishedTable, "extracted/latest_pack_counts", schemas.PACK_COUNT
        )
        self.latest_book_counts = make_table(
            PublishedTable, "extracted/latest_book_counts", schemas.BOOK_COUNT
        )
        self.fetched_replies = make_table(
            AppendOnlyTable, "extracted/fetched_replies", schemas.REPLY
        )
        self.routed_replies = PublishedTable(
            spark,
            f"{self.root}/extracted/routed_replies",
            schemas.ROUTED_REPLY,
            ("route",),
        )

        self.isbn_sketches = make_table(
            PublishedTable, "transformed/isbn_sketches", schemas.ISBN_SKETCH
        )
        self.sketched_files = make_table(
            PublishedTable, "transformed/sketched_files", schemas.INPUT_FILE
        )
        self.first_records = make_table(
            PublishedTable, "transformed/first_records", schemas.FIRST_RECORD
        )
        self.catalog = make_table(SnapshotTable, "transformed/catalog", schemas.CATALOG)
        self.tracked_books = make_table(
            SnapshotTable, "transformed/tracked_books", schemas.TRACKED_BOOK
        )
        self.run_catalogs = make_table(
            SnapshotTable, "transformed/run_catalogs", schemas.CATALOG
        )
        self.merged_runs = make_table(
            PublishedTable, "transformed/merged_runs", {"run_id": "string"}
        )
        self.cumulative_catalog = make_table(
            PublishedTable, "transformed/cumulative_catalog", schemas.CUMULATIVE_CATALOG
        )
        self.mention_sets = make_table(
            SnapshotTable, "transformed/mention_sets", schemas.MENTION_SET
        )
        self.book_counts = make_table(
            SnapshotTable, "transformed/book_counts", schemas.BOOK_COUNT
        )
        self.facts = make_table(SnapshotTable, "transformed/facts", schemas.BOOK_FACT)
        self.latest_facts = make_table(
            PublishedTable, "transformed/latest_facts", schemas.BOOK_FACT
        )

        self.served_catalog = make_table(
            PublishedTable, "main/catalog", schemas.CATALOG
        )
        self.watermarks = make_table(PublishedCsv, "main/watermarks", schemas.WATERMARK)
        self.boards = make_table(SnapshotTable, "main/boards", schemas.STORED_BOARD)
        self.backfilled_boards = make_table(
            SnapshotTable, "main/backfilled_boards", schemas.BOARD
        )
        self.latest_board = make_table(
            PublishedTable, "main/latest_board", schemas.STORED_BOARD
        )
        self.live_board = make_table(
            PublishedTable, "main/live_board", schemas.LIVE_BOARD
        )
        self.panels = PublishedTable(
            spark, f"{self.root}/main/panels", schemas.PANEL, ("panel",)
        )
        self.page = PublishedTable(
            spark, f"{self.root}/main/page", schemas.PAGE_ITEM, ("panel",)
        )
        self.book_talk = make_table(
            PublishedModel, "main/book_talk_model", schemas.MODEL_QUALITY
        )
        self.board_states = {
            mode: make_table(
                PublishedTable, f"main/board_state/{mode}", schemas.BOARD_STATE
            )
            for mode in ("refresh", "rebuild")
        }

        self.pack_requests = make_table(
            PublishedTable, "work/pack_requests", schemas.PACK_REQUEST
        )
        self.book_requests = make_table(
            PublishedTable, "work/book_requests", schemas.BOOK_REQUEST
        )
        self.due_requests = make_table(
            PublishedTable, "work/due_requests", schemas.DUE_REQUEST
        )
        self.acknowledgements = make_table(
            PublishedTable, "work/acknowledgements", schemas.ACKNOWLEDGEMENT
        )
        self.retries = make_table(
            PublishedTable, "work/retries", schemas.UNANSWERED_REQUEST
        )

        self.dead_letters = make_table(
            PublishedTable, "quarantine/requests", schemas.UNANSWERED_REQUEST
        )
        self.rejected_books = make_table(
            PublishedTable, "quarantine/books", schemas.REJECTED_BOOK
        )
        self.unreadable_files = make_table(
            PublishedTable, "quarantine/files", {"path": "string"}
        )
