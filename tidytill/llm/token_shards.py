"""Read and write a tokenized corpus as `seekable` shards sorted by doc_id and listed in a Parquet manifest.

Tasks access the shards directly. Spark commits the manifest last, so a missing manifest means an incomplete write.
"""

from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidytill.llm.piece_cache import LOOKUP_BYTES
from tidytill.llm.rows import deduplicate_by_id
from tidytill.llm.seekable import ShardReader, write_shard
from tidytill.llm.tasks import chunks, create_file, open_file, utf8
from tidytill.llm.tokenizing import pack_ids, broadcast_vocabulary, text_encoder
from tidytill.operators.ranking import running_totals
from tidytill.sources.folders import join_path, qualify_path
from tidytill.sources.shipping import Batches, map_batches

_MANIFEST_SCHEMA = (
    "shard string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)
_TOKENS_PER_BATCH = 2**20


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_documents: int = 100_000,
) -> None:
    """Tokenize each text in full, append `end_id` and write shards to `folder`, which must not contain a corpus.

    Token ids use two bytes if the vocabulary allows, otherwise four. A null or empty text is stored as just
    `end_id`. Null and duplicate document ids are handled by `deduplicate_by_id`, other columns are ignored,
    and empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    definition = broadcast_vocabulary(spark, tokenizer_file)
    base_uri = qualify_path(spark, folder)
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_file(tokenizer_file).get_vocab().values())
        < 2**16
        else 4
    )

    def encode_batches(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        encode = text_encoder(definition.value)
        packed_end_id = pack_ids([end_id])
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in chunks(batch["text"], LOOKUP_BYTES)
        ):
            for doc_id, ids in zip(
                chunk["doc_id"].to_pylist(), encode(chunk["text"].to_pylist())
            ):
                yield doc_id, np.frombuffer(ids + packed_end_id, "<u4")

    def write_partition(batches: Batches) -> Batches:
        encoded_docs = encode_batches(batches)
        for shard_index, first_doc in enumerate(encoded_docs):
            shard_name = (
                f"tokens-{TaskContext.get().partitionId():06d}-{shard_index:04d}.zst"
            )
            with create_file(join_path(base_uri, shard_name)) as stream:
                summary = write_shard(
                    stream,
                    chain([first_doc], islice(encoded_docs, shard_documents - 1)),
                    id_bytes,
                )
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard_name, **summary._asdict()}]
            )

    texts = deduplicate_by_id(
        documents.select(F.col("doc_id").cast("long"), "text"), "doc_id"
    )
    sorted_texts = texts.orderBy("doc_id").withColumn("text", utf8("text"))
    map_batches(sorted_texts, write_partition, _MANIFEST_SCHEMA).write.parquet(
        join_path(folder, "manifest")
    )


def _iter_shard_readers(
    base_uri: str, batches: Batches
) -> Iterator[tuple[dict, ShardReader]]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(join_path(base_uri, shard["shard"])) as file:
            yield shard, ShardReader(file, shard["shard"])


def _repartition_shards(shards: DataFrame) -> DataFrame:
    """Distribute shards evenly across tasks. Manifest rows are tiny, so Spark would otherwise use one partition."""
    return shards.repartition(
        int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def _find_requested_frames(
    shards: DataFrame, base_uri: str, requested_ids: DataFrame
) -> DataFrame:
    """Return the shards and `frames` of the requested documents, reading only the indexes of shards in the id range."""

    def list_frames(batches: Batches) -> Batches:
        for shard, reader in _iter_shard_readers(base_uri, batches):
            frames = np.arange(len(reader.doc_ids))
            yield pa.record_batch(
                {
                    "shard": [shard["shard"]] * len(frames),
                    "frame": frames,
                    "doc_id": reader.doc_ids,
                }
            )

    min_id, max_id = requested_ids.agg(F.min("doc_id"), F.max("doc_id")).first()
    in_range = shards.filter(
        (F.col("last_doc_id") >= F.lit(min_id))
        & (F.col("first_doc_id") <= F.lit(max_id))
    )
    frames = map_batches(
        _repartition_shards(in_range),
        list_frames,
        "shard string, frame long, doc_id long",
    )
    matched = frames.join(requested_ids.select("doc_id").distinct(), "doc_id", "semi")
    return shards.join(
        matched.groupBy("shard").agg(
            F.array_sort(F.collect_list("frame")).alias("frames")
        ),
        "shard",
    )


def read_token_shards(
    spark: SparkSession, folder: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) for all stored documents, or those whose `doc_id` is in `requested_ids`.

    `start` is the document's token offset in the full corpus, and `ids` are packed as described in `tokenizing`.
    Only the returned documents' frames are decompressed. A corrupt frame fails the job with an error naming its shard.
    """
    base_uri = qualify_path(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        for shard, reader in _iter_shard_readers(base_uri, batches):
            frames = np.array(shard.get("frames", range(len(reader.doc_ids))))
            token_counts = np.diff(reader.token_starts)
            batch_numbers = np.cumsum(token_counts[frames]) // _TOKENS_PER_BATCH
            for batch_frames in np.split(
                frames, np.flatnonzero(np.diff(batch_numbers)) + 1
            ):
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[batch_frames],
                        "start": shard["end"]
                        - shard["n_tokens"]
                        + reader.token_starts[batch_frames],
                        "n_tokens": token_counts[batch_frames],
                        "ids": [
                            reader.read(frame).astype("<u4").tobytes()
                            for frame in batch_frames
                        ],
                    }
                )

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        join_path(folder, "manifest")
    )
    shards = running_totals(manifest, ["first_doc_id"], {"end": F.col("n_tokens")})
    if requested_ids is not None:
        shards = _find_requested_frames(shards, base_uri, requested_ids)
    return map_batches(
        _repartition_shards(shards),
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )
