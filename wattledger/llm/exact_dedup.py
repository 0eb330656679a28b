"""Exact deduplication using a stateful streaming aggregation.

Incoming documents are appended to a content directory, where a locator (file name and row index)
permanently identifies each text. A streaming aggregation reads that directory. Its state is keyed by
digest, stored in RocksDB and never expires. It holds the canonical row's id and locator, the locator
of the first row seen, and a count, but no text. When a digest recurs, both texts are fetched by
locator and compared byte by byte. If they differ, rows with that digest are regrouped by their full
text, so a hash collision never drops a document.

Map-side partial aggregation keeps the shuffle small for heavily duplicated texts. The joins that
compare and label the duplicates are salted to spread them across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattledger.llm.corpus import string_or_empty
from wattledger.llm.skew import salted_join
from wattledger.operators.checkpoints import measure, pin_columnar, scratch_folder
from wattledger.operators.joins import fits_broadcast, join_lookup
from wattledger.settings import create_session_with_overrides
from wattledger.sources.filesystem import make_dirs

# Characters ignored when comparing texts.
WHITE_SPACE = " \t\n\v\f\r"

_LOCATOR_TYPE = "struct<file:string,row:bigint>"
_SCHEMAS = {
    "content": "doc_id long, n_chars int, sha256 binary, content binary",
    "groups": f"digest binary, group_size long, keeper struct<rank:int,unnamed:boolean,doc_id:long,locator:{_LOCATOR_TYPE}>",
    "collisions": "digest binary",
}
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Share one memory budget across all partitions on an executor, and disable disk preallocation.
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.maxMemoryUsageMB": "128",
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
}


def find_exact_copies(documents: DataFrame) -> DataFrame:
    """Stream ``documents`` through a new store and return the deduplication results (see ``DedupStore.verdicts``)."""
    spark = documents.sparkSession
    store = DedupStore(spark, scratch_folder(spark, "exact-dedup"))
    store.deliver(documents)
    store.start().awaitTermination()
    return store.verdicts()


@dataclass(frozen=True)
class DedupStore:
    """Stores all ingested documents and their deduplication state in a directory on shared storage.

    The state key is the first ``digest_bytes`` bytes of the SHA-256. A shorter key reduces state size
    without changing the results.
    """

    spark: SparkSession
    folder: str
    digest_bytes: int = 16

    def __post_init__(self) -> None:
        for dataset in _SCHEMAS:
            make_dirs(self.spark, f"{self.folder}/{dataset}")

    def deliver(self, documents: DataFrame) -> None:
        """Append (doc_id, text) rows, ignoring other columns. Not idempotent: a redelivered row is counted again."""
        content = string_or_empty("text")
        for character in WHITE_SPACE:
            content = F.replace(content, F.lit(character))
        normalized = documents.select(
            F.col("doc_id").cast("long"),
            F.length(string_or_empty("text")).alias("n_chars"),
            content.cast("binary").alias("content"),
        )
        hashed = normalized.withColumn("sha256", F.unhex(F.sha2("content", 256)))
        hashed.write.parquet(f"{self.folder}/content", mode="append")

    def start(self, every: str | None = None) -> StreamingQuery:
        """Process all new documents and stop, or keep running if ``every`` is a trigger interval such as "1 minute"."""
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_SETTINGS.items()
        }
        # For a one-off run, unload the state store on commit to free its memory immediately.
        session = create_session_with_overrides(
            self.spark,
            settings | {f"{_STATE_STORE}.unloadOnCommit": str(not every).lower()},
        )
        new_rows = self._located(
            session.readStream.schema(_SCHEMAS["content"]).parquet(
                f"{self.folder}/content"
            )
        )
        timestamped = new_rows.withColumn("arrived_at", F.current_timestamp())
        first_seen = F.min(F.struct("arrived_at", "locator"))["locator"]
        groups = timestamped.groupBy("digest").agg(
            *_group_aggregates(), first_seen.alias("first_seen")
        )
        changes = groups.unionByName(
            new_rows.select("digest", "locator"), allowMissingColumns=True
        )
        return (
            changes.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/state")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(lambda batch, _: self._record(pin_columnar(batch)))
            .start()
        )

    def verdicts(self) -> DataFrame:
        """Return doc_id, keep_id, group_size, kept and text_sha256 per ingested row, once the stream has caught up.

        Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as
        empty. The row with the most code points is kept, with ties broken by smallest doc_id, nulls last.
        Identical rows are all counted and exactly one is kept. An empty store returns no rows.
        """
        rows = self._located(self._read("content"))
        latest = (
            self._read("groups")
            .groupBy("digest")
            .agg(F.max(F.struct("group_size", "keeper")).alias("state"))
        )
        collisions = self._read("collisions").distinct()
        results = salted_join(
            rows.drop("content"),
            latest.select("digest", "state.*"),
            "digest",
            "locator",
        )
        if not collisions.isEmpty():
            colliding = pin_columnar(join_lookup(rows, collisions, ["digest"], "semi"))
            regrouped = join_lookup(
                colliding,
                colliding.groupBy("content").agg(*_group_aggregates()),
                ["content"],
            )
            results = join_lookup(results, collisions, ["digest"], "anti").unionByName(
                regrouped.drop("content")
            )
        return results.selectExpr(
            "doc_id",
            "keeper.doc_id as keep_id",
            "group_size",
            "locator = keeper.locator as kept",
            "lower(hex(sha256)) as text_sha256",
        )

    def _record(self, changes: DataFrame) -> None:
        """Log a micro-batch's hash collisions and group updates. Readers of both logs deduplicate replayed batches."""
        groups = changes.where("locator is null")
        new_rows = changes.where("locator is not null")
        first_seen = groups.where("group_size > 1").select("digest", "first_seen")
        matches = salted_join(
            new_rows.select("digest", "locator"), first_seen, "digest", "locator"
        )
        candidate_duplicates = matches.where("locator != first_seen")
        locators = candidate_duplicates.selectExpr(
            "digest", "locator", "false as is_first"
        ).union(first_seen.selectExpr("digest", "first_seen", "true"))
        texts = pin_columnar(self._with_content(locators))
        first_texts = texts.where("is_first").selectExpr("digest", "content as known")
        collisions = salted_join(
            texts.where("not is_first"), first_texts, "digest", "locator"
        ).where("content != known")
        collisions.select("digest").write.parquet(
            f"{self.folder}/collisions", mode="append"
        )
        groups.select("digest", "group_size", "keeper").write.parquet(
            f"{self.folder}/groups", mode="append"
        )

    def _with_content(self, locators: DataFrame) -> DataFrame:
        """Fetch texts by locator. A batch small enough to broadcast reads only its own files and avoids a shuffle."""
        texts = self._located(self._read("content", locators.sparkSession))
        lookup = measure(locators)
        if fits_broadcast(lookup):
            files = [
                row.file
                for row in lookup.table.select("locator.file").distinct().collect()
            ]
            texts = texts.where(F.col("locator.file").isin(files))
        return join_lookup(
            texts.select("locator", "content"), lookup, ["locator"], "inner"
        )

    def _read(self, dataset: str, session: SparkSession | None = None) -> DataFrame:
        return (
            (session or self.spark)
            .read.schema(_SCHEMAS[dataset])
            .parquet(f"{self.folder}/{dataset}")
        )

    def _located(self, content: DataFrame) -> DataFrame:
        locator = F.expr(
            "struct(_metadata.file_name as file, _metadata.row_index as row)"
        )
        return content.withColumns(
            {"digest": F.substring("sha256", 1, self.digest_bytes), "locator": locator}
        )


def _group_aggregates() -> list[Column]:
    sort_key = F.expr(
        "struct(-n_chars as rank, doc_id is null as unnamed, doc_id, locator)"
    )
    return [F.count("*").alias("group_size"), F.min(sort_key).alias("keeper")]
