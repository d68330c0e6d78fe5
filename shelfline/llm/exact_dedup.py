"""Exact deduplication using a cuckoo-filter index that supports inserts and deletes.

Digests of the indexed texts are hash-partitioned into buckets, each with its own filter. A text
that misses the filter is new and needs no verification. Hits are verified against their bucket's
contents, so neither false positives nor hash collisions can merge different texts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import corpus
from shelfline.llm.corpus import KEY_COLUMNS, measured, stored
from shelfline.llm.cuckoo import CuckooFilter
from shelfline.operators.joins import attach
from shelfline.sources.tables import empty_table

_BUCKET_KEYS = 100_000
_ENTRY = ["bucket", "key", "keep_id"]
_CONTENT = ["bucket", "key", "content"]
_SCHEMAS = {
    "filters": "bucket int, slots binary",
    "keys": "bucket int, key long, keep_id long",
    "contents": "bucket int, key long, keep_id long, content string",
}


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """Flag exact duplicates within one table using a new index; see :meth:`ExactIndex.insert`."""
    buckets, _ = corpus.plan_shards(docs, _BUCKET_KEYS)
    return ExactIndex.empty(docs.sparkSession, buckets).insert(docs)[1]


@dataclass(frozen=True)
class ExactIndex:
    """A deduplication index: one filter per bucket, plus each text's key, canonical id and content.

    Texts are compared after collapsing each run of ASCII whitespace to a single space. Updates
    return a new index and leave this one valid. Until the index is saved, ``contents`` is a view of
    the inserted documents.
    """

    buckets: int
    filters: DataFrame
    keys: DataFrame
    contents: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, buckets: int) -> "ExactIndex":
        """Create an empty index. A task loads a whole bucket's keys, so aim for 100,000 in each."""
        return cls(
            buckets, *(empty_table(spark, schema) for schema in _SCHEMAS.values())
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ExactIndex":
        """Load an index written by :meth:`save`."""
        tables = (
            spark.read.schema(ddl).parquet(f"{folder}/{name}")
            for name, ddl in _SCHEMAS.items()
        )
        return cls(spark.read.parquet(f"{folder}/layout").first().buckets, *tables)

    def save(self, folder: str) -> None:
        """Write the index to a new folder, with the contents partitioned by bucket."""
        metadata = self.keys.sparkSession.range(1).select(
            F.lit(self.buckets).alias("buckets")
        )
        self.filters.write.parquet(f"{folder}/filters")
        self.keys.write.parquet(f"{folder}/keys")
        contents = self.contents.dropDuplicates().hint("rebalance", "bucket")
        contents.write.parquet(f"{folder}/contents", partitionBy="bucket")
        metadata.write.parquet(f"{folder}/layout")

    def insert(self, docs: DataFrame) -> tuple["ExactIndex", DataFrame]:
        """Index the new texts in ``docs``. Return the new index and ``docs`` with these columns:

        * ``keep_id``: the canonical id if the text is already indexed, else its smallest ``doc_id``;
        * ``group_size``: the number of rows in ``docs`` with this text, including duplicate rows;
        * ``kept``: whether ``keep_id`` is the row's own id, so copies of that row are kept too;
        * ``text_sha256``: the digest of the full normalised text.

        Existing output columns are overwritten. Null text is treated as empty. A row with a null id
        is kept in a group of its own, has a null ``keep_id``, and is not indexed.
        """
        incoming = self._arrivals(docs)
        results = incoming.distinct().join(
            self._verified(docs, incoming), KEY_COLUMNS, "left"
        )
        results = stored(
            results.withColumn("keep_id", F.nvl("keep_id", "doc_id")), "verdicts"
        )

        new_entries = results.filter("keep_id = doc_id AND is_live IS NOT TRUE")
        new_entries = new_entries.groupBy(*_ENTRY, "doc_id").agg(
            F.min("variant").alias("variant")
        )
        new_entries = stored(new_entries, "keys")
        keys = self.keys.unionByName(new_entries.select(*_ENTRY))
        contents = (
            corpus.select_texts_with_id(docs)
            .join(new_entries, KEY_COLUMNS)
            .select(*_ENTRY, _normalized_content())
        )
        index = replace(
            self,
            filters=self._changed_filters(new_entries, _add_to_filter, keys),
            keys=keys,
            contents=self.contents.unionByName(contents),
        )
        return index, corpus.join_doc_results(
            docs,
            results.select(*KEY_COLUMNS, "keep_id", "group_size", "digest"),
            lambda result: {
                "keep_id": result["keep_id"],
                "group_size": F.nvl(result["group_size"], F.lit(1)),
                "kept": result["keep_id"].eqNullSafe(result["doc_id"]),
                "text_sha256": F.lower(F.hex(result["digest"])),
            },
        )

    def delete(self, docs: DataFrame) -> "ExactIndex":
        """Return a new index without the texts in ``docs``. Texts not in the index are ignored."""
        incoming = self._arrivals(docs)
        indexed = self._verified(docs, incoming).filter("is_live")
        deleted = stored(
            incoming.join(indexed, KEY_COLUMNS).select(*_ENTRY).distinct(), "deleted"
        )
        keys = stored(self.keys.join(deleted, _ENTRY, "left_anti"), "keys")
        return replace(
            self,
            filters=self._changed_filters(deleted, _remove_from_filter, keys),
            keys=keys,
            contents=self.contents.join(deleted, _ENTRY, "left_anti"),
        )

    def _arrivals(self, docs: DataFrame) -> DataFrame:
        digests = corpus.select_keyed_texts(docs).select(
            *KEY_COLUMNS, _digest(_normalized_content()).alias("digest")
        )
        hash_columns = {
            "bucket": F.pmod(F.hash("digest"), self.buckets),
            "key": F.xxhash64("digest"),
        }
        return stored(digests, "digests").withColumns(hash_columns)

    def _verified(self, docs: DataFrame, incoming: DataFrame) -> DataFrame:
        """Verify filter hits by content, returning ``keep_id``, ``group_size`` and ``is_live``."""
        probes = incoming.filter("doc_id IS NOT NULL").select("bucket", "key")
        hits = (
            probes.mapInArrow(
                _preaggregate_keys, "bucket int, key long, count_all long"
            )
            .groupBy("bucket")
            .cogroup(self.filters.groupBy("bucket"))
            .applyInArrow(_probe_filter, "bucket int, key long")
        )
        hits = stored(hits, "hits")
        hit_keys = measured(hits.select("key"))
        candidates = stored(
            attach(incoming, hit_keys, ["key"], "left_semi").distinct(), "suspects"
        )
        texts = attach(
            corpus.select_texts_with_id(docs), measured(candidates), KEY_COLUMNS
        )
        texts = stored(
            texts.select(*KEY_COLUMNS, "bucket", "key", _normalized_content()),
            "contents",
        )

        indexed = self.contents.filter(_bucket_filter(hits)).join(
            hit_keys, "key", "left_semi"
        )
        groups = (
            texts.unionByName(indexed, allowMissingColumns=True)
            .groupBy(*_CONTENT)
            .agg(
                F.coalesce(F.min("keep_id"), F.min("doc_id")).alias("keep_id"),
                F.count("doc_id").alias("group_size"),
                (F.count("keep_id") > 0).alias("is_live"),
            )
        )
        return attach(texts, groups, _CONTENT).drop(*_CONTENT).distinct()

    def _changed_filters(
        self, changes: DataFrame, update_fn: Callable, keys: DataFrame
    ) -> DataFrame:
        """Apply key changes to each bucket's filter, rebuilding it from ``keys`` on overflow."""
        schema = _SCHEMAS["filters"]
        by_bucket = changes.select("bucket", "key").groupBy("bucket")
        cogrouped = by_bucket.cogroup(self.filters.groupBy("bucket"))
        filters = stored(cogrouped.applyInArrow(update_fn, schema), "filters")
        overflow_keys = keys.filter(_bucket_filter(filters.filter("slots IS NULL")))
        rebuilt = overflow_keys.groupBy("bucket").applyInArrow(_rebuild_filter, schema)
        return filters.filter("slots IS NOT NULL").union(stored(rebuilt, "filters"))


def _normalized_content() -> Column:
    return F.regexp_replace(corpus.text(), r"[\x20\x09-\x0D]+", " ").alias("content")


def _digest(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _bucket_filter(rows: DataFrame) -> Column:
    return F.col("bucket").isin(
        [row.bucket for row in rows.select("bucket").distinct().collect()]
    )


def _preaggregate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count keys within each batch before the shuffle to reduce skew from hot keys."""
    for batch in batches:
        grouped = pa.table(batch).group_by(["bucket", "key"], use_threads=False)
        yield from grouped.aggregate([([], "count_all")]).to_batches()


def _deserialize_filter(row: pa.Table) -> CuckooFilter:
    return CuckooFilter(*row["slots"].to_pylist())


def _serialize_filter(bucket: tuple, slots: CuckooFilter | None) -> pa.Table:
    serialized = pa.array([slots and bytes(slots)], pa.binary())
    return pa.table({"bucket": pa.array(bucket, pa.int32()), "slots": serialized})


def _probe_filter(probes: pa.Table, stored_filter: pa.Table) -> pa.Table:
    """Return the keys that hit the bucket's filter or may be duplicated within the batch."""
    indexed = _deserialize_filter(stored_filter)
    seen = CuckooFilter.sized_for(len(probes))
    added_keys, hits = [], {}
    key_counts = zip(probes["key"].to_pylist(), probes["count_all"].to_pylist())
    for row_index, (key, count) in enumerate(key_counts):
        if count > 1 or key in indexed or key in seen:
            hits[key] = row_index
        else:
            added_keys.append(key)
            seen = seen if seen.add(key) else CuckooFilter.of(added_keys)
    return probes.select(["bucket", "key"]).take(pa.array(hits.values(), pa.int64()))


def _add_to_filter(
    bucket: tuple, changes: pa.Table, stored_filter: pa.Table
) -> pa.Table:
    cuckoo_filter = _deserialize_filter(stored_filter)
    return _serialize_filter(
        bucket,
        (
            cuckoo_filter
            if all(map(cuckoo_filter.add, changes["key"].to_pylist()))
            else None
        ),
    )


def _remove_from_filter(
    bucket: tuple, changes: pa.Table, stored_filter: pa.Table
) -> pa.Table:
    cuckoo_filter = _deserialize_filter(stored_filter)
    for key in changes["key"].to_pylist():
        cuckoo_filter.remove(key)
    return _serialize_filter(bucket, cuckoo_filter)


def _rebuild_filter(bucket: tuple, keys: pa.Table) -> pa.Table:
    return _serialize_filter(bucket, CuckooFilter.of(keys["key"].to_pylist()))
