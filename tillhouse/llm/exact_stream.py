"""Exact deduplication as a stateful stream, using only built-in Spark operations.

State is stored in RocksDB and never expires. For each digest it holds no text, only the id and
locator (file and row) of the original: the first document seen with that digest. When a later
document matches the digest, both texts are fetched by locator and compared in full, so a hash
collision can never drop a document.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    explode,
    lit,
    raise_error,
    sha2,
    struct,
    substring,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.llm.corpus import (
    DOC_KEY_TYPE,
    ascii_lower,
    doc_key,
    select_one_row_per_doc,
    text_or_empty,
)
from tillhouse.operators.joins import bloom_filter_by_keys, lookup_join, union_all
from tillhouse.schemas import conform_to_schema, to_ddl
from tillhouse.session import (
    materialize,
    preferring,
    release_materialized,
    working_folder,
)
from tillhouse.sources.landing import literal_path
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start_job, read_feed_stream

TEXTS_SCHEMA = {"doc_id": "bigint", "text": "string"}
DEDUP_DECISIONS_SCHEMA = {
    "doc": DOC_KEY_TYPE,
    "locator": "struct<file:string,row:bigint>",
    "digest": "string",
    "original_id": "bigint",
    "is_copy": "boolean",
    "colliding_text": "string",
}

# Verifying digest matches may open many older files, so each micro-batch reads all available input.
BATCH_BYTES = 2**62

# An executor may host many state partitions, so share one cache and disable disk preallocation.
STATE_STORE_MEMORY_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class ExactDeduplicator:
    """Finds exact duplicates in the Parquet file or directory `source`, storing state in `target`.

    Texts are compared after ASCII lowercasing, with null treated as empty. Files may be added to
    the source at any time, but must not change afterwards. A digest is the first `digest_digits`
    hex digits of the SHA-256 hash; fewer digits shrink the state without affecting the results.
    """

    def __init__(
        self, spark: SparkSession, source: str, target: str, digest_digits: int = 64
    ):
        self._spark = spark
        self._digest_digits = digest_digits
        # A file stream cannot read a single file by path, but can through a glob that matches it.
        parent, separator, basename = source.rstrip("/").rpartition("/")
        self._source = f"{parent}{separator}{{{basename}}}"
        self._tables = Warehouse(spark, target)
        self._verdicts = self._tables.append_table("verdicts", DEDUP_DECISIONS_SCHEMA)

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Process new files every `trigger_interval`; if None, process available files and stop."""
        digest = substring(sha2(_normalized_text(), 256), 1, self._digest_digits)
        incoming_df = read_feed_stream(
            self._spark, self._source, TEXTS_SCHEMA, BATCH_BYTES
        )
        incoming_df = incoming_df.select(
            digest.alias("digest"), doc_key(), _row_locator()
        )
        # Both branches below reuse this shuffle of a few small columns, so texts are hashed once.
        incoming_df = incoming_df.repartition("locator")

        # The earliest batch wins, so an original never changes. Unlike `dropDuplicates`, an
        # aggregate combines duplicates map-side, so a frequent text does not skew one task.
        with_age_df = incoming_df.withColumn("age", -unix_micros(current_timestamp()))
        state_df = with_age_df.groupBy("digest").agg(
            F.max(struct("age", "doc", "locator")).alias("s")
        )
        originals_df = state_df.select(
            "digest", "s.doc", "s.locator", lit(True).alias("is_state")
        )
        updates_df = originals_df.union(incoming_df.withColumn("is_state", lit(False)))
        with preferring(self._spark, STATE_STORE_MEMORY_CONF):
            return start_job(
                updates_df, self._tables, "digests", self._judge, trigger_interval
            )

    def verdicts(self) -> DataFrame:
        """Return the decision for each processed row; `is_copy` marks a duplicate of `original_id`."""
        return self._verdicts.read()

    def groups(self) -> DataFrame:
        """Return `doc`, `doc_id`, `keep_id`, `group_size`, `kept` and `digest` per processed row.

        Exactly one row is kept per duplicate group: the one with the largest id, with null
        sorting lowest. Ties go to the last row in the source.
        """
        sort_key = struct(col("doc.doc_id").alias("doc_id"), "locator")
        decisions_df = self.verdicts().withColumn(
            "group", struct("digest", "colliding_text")
        )
        groups_df = decisions_df.groupBy("group").agg(
            F.max(sort_key).alias("keeper"), count("*").alias("n")
        )
        return lookup_join(decisions_df, groups_df, ["group"]).select(
            "doc",
            "doc.doc_id",
            col("keeper.doc_id").alias("keep_id"),
            col("n").alias("group_size"),
            (sort_key == col("keeper")).alias("kept"),
            "digest",
        )

    def _judge(self, updates_df: DataFrame, batch_id: str) -> None:
        originals_df = updates_df.filter("is_state").select(
            "digest",
            col("doc.doc_id").alias("original_id"),
            col("locator").alias("original"),
        )
        incoming_df = lookup_join(
            updates_df.filter(~col("is_state")), originals_df, ["digest"], "inner"
        )
        incoming_df = materialize(incoming_df)
        is_candidate = col("locator") != col("original")
        candidates_df = incoming_df.filter(is_candidate)

        locators_df = candidates_df.select(
            explode(array("locator", "original")).alias("locator")
        )
        texts_df = materialize(self._fetch(locators_df.distinct()))
        compared_df = lookup_join(
            candidates_df, texts_df.toDF("original", "original_text"), ["original"]
        )
        compared_df = lookup_join(compared_df, texts_df, ["locator"])
        is_text_missing = col("text").isNull() | col("original_text").isNull()
        file_changed_error = raise_error(
            "A file that was deduplicated earlier has changed."
        )
        is_copy = when(is_text_missing, file_changed_error).otherwise(
            col("text") == col("original_text")
        )
        compared_df = compared_df.withColumn("is_copy", is_copy)
        compared_df = compared_df.withColumn(
            "colliding_text", when(~col("is_copy"), col("text"))
        )

        first_seen_df = incoming_df.filter(~is_candidate).withColumn(
            "is_copy", lit(False)
        )
        self._verdicts.append(union_all(first_seen_df, compared_df), batch_id)
        release_materialized(incoming_df, texts_df)

    def _fetch(self, locators_df: DataFrame) -> DataFrame:
        """Return the normalized `text` for each `locator` in `locators_df`.

        Only the referenced files are read, and a bounded-size Bloom filter drops most of their
        other rows before the shuffle.
        """
        files = locators_df.select("locator.file").distinct().collect()
        reader = self._spark.read.schema(to_ddl(TEXTS_SCHEMA)).option(
            "recursiveFileLookup", "true"
        )
        source_df = reader.parquet(*(literal_path(unquote(row.file)) for row in files))
        prefiltered_df = bloom_filter_by_keys(
            source_df.select(_row_locator(), "text"), locators_df, ["locator"]
        )
        # A semi-join would be pushed below the filter. Locators are unique, so an inner join is safe.
        return prefiltered_df.join(locators_df, "locator").select(
            "locator", _normalized_text().alias("text")
        )


def find_exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return `ExactDeduplicator.groups` for a static corpus, without retaining any state."""
    with working_folder(spark) as state_dir:
        deduplicator = ExactDeduplicator(spark, source, state_dir)
        deduplicator.start().awaitTermination()
        return materialize(deduplicator.groups())


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate any documents DataFrame, keeping one full row per `find_exact_duplicate_groups` group."""
    with working_folder(docs.sparkSession) as staging_dir:
        conform_to_schema(docs, TEXTS_SCHEMA).write.parquet(staging_dir)
        groups_df = find_exact_duplicate_groups(docs.sparkSession, staging_dir)
    return select_one_row_per_doc(docs, groups_df.filter("kept"))


def _normalized_text() -> Column:
    return ascii_lower(text_or_empty())


def _row_locator() -> Column:
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    return struct(file_path.alias("file"), row_index.alias("row")).alias("locator")
