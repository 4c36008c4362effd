"""Streaming jobs for the Bronze, Silver and Gold layers. Each produces the same table as its batch equivalent."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.feeds import FEEDS, LOAD_DATE, Feed, identify
from ledgerloom.models import gold
from ledgerloom.models.postings import resolvable
from ledgerloom.models.silver import build_transaction_facts
from ledgerloom.plans.bronze import ingest_files
from ledgerloom.plans.merges import WeeklySummary
from ledgerloom.plans.run import Run
from ledgerloom.runtime.folders import Folder
from ledgerloom.sources.deliveries import DropFolder, parse_delivery_name
from ledgerloom.sources.journal import Journal
from ledgerloom.sources.lake import Lake
from ledgerloom.sources.table import Table
from ledgerloom.streaming.job import StreamJob, batch_name


class BronzeIngestJob(StreamJob):
    """Ingests files for ``feeds`` from a drop folder. Rejected files go to the run log without failing the job.

    The stream is used only for file discovery, because a streaming CSV source would parse every file with the
    first file's header.
    """

    def __init__(
        self, lake: Lake, drop_folder: Folder, feeds: Collection[Feed] = FEEDS
    ):
        super().__init__(lake.root / "control/bronze_landing")
        self.lake = lake
        self.drop_folder = drop_folder.create()
        self.feeds = feeds

    def arrivals(self) -> DataFrame:
        """Return this job's input stream: the drop folder entry name of each new file. File content is not read."""
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        # By default, Spark ignores files with a timestamp more than a week older than the newest file seen.
        options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
        reader = (
            self.lake.spark.readStream.format("binaryFile")
            .schema(schema)
            .options(**options)
        )
        depth = self.drop_folder.uri().count("/") + 1
        return reader.load(self.drop_folder.path).select(
            F.get(F.split("path", "/"), depth).alias("entry")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        names = (
            parse_delivery_name(row.entry) for row in batch_df.distinct().collect()
        )
        names_to_ingest = [
            name
            for name in names
            if not identify(name) or identify(name).feed in self.feeds
        ]
        ingest_files(
            self.lake, DropFolder(self.drop_folder), names_to_ingest, Run(strict=False)
        )


class SilverFactsJob(StreamJob):
    """Appends transaction facts to ``table`` and logs the number of null signed amounts per micro-batch."""

    def __init__(self, folder: Folder, codes_df: DataFrame):
        super().__init__(folder)
        self.codes = codes_df
        self.table = Table(folder / "facts", partition_by=LOAD_DATE, sort_writes=False)
        self._log = Journal(folder / "batch_log")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return build_transaction_facts(stream_df, self.codes)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(self.table.clustered(batch_df), batch_name(batch_id))
        if self._log.last_number() == batch_id:
            null_signed_count = F.count_if(F.col("_signed_amount").isNull()).alias(
                "null_signed_rows"
            )
            counts = (
                self.table.read_last_write()
                .agg(F.count("*").alias("fact_rows"), null_signed_count)
                .first()
            )
            self._log.append({"batch": batch_id, **counts.asDict()})

    def batch_log(self) -> DataFrame:
        """Return the counts of fact rows and null signed amounts for each micro-batch."""
        return self._log.read("batch bigint, fact_rows bigint, null_signed_rows bigint")


class DailyMartJob(StreamJob):
    """Overwrites the daily mart after each micro-batch.

    Running totals are kept in Spark's streaming aggregation state. With only a few rows per calendar day, the
    state needs no watermark, so late transactions are never dropped.
    """

    output_mode = "complete"

    def __init__(self, folder: Folder, codes_df: DataFrame):
        super().__init__(folder)
        self.codes = codes_df
        self.table = Table(folder / "mart")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return gold.compute_daily_totals(build_transaction_facts(stream_df, self.codes))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.overwrite(gold.build_daily_mart(batch_df))


class WeeklyMartJob(StreamJob):
    """Upserts each micro-batch's account-weeks into ``summary``. The mart holds the state, so no late data is dropped."""

    def __init__(self, folder: Folder, codes_df: DataFrame, history_df: DataFrame):
        super().__init__(folder)
        self.codes = codes_df
        self.history = history_df
        self.summary = WeeklySummary(folder / "mart")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        facts_df = resolvable(build_transaction_facts(stream_df, self.codes))
        return facts_df.select(
            "account_id",
            "transaction_date",
            "transaction_type",
            "_signed_amount",
            "_is_resolvable",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.summary.merge(batch_df, self.history, batch_name(batch_id))
