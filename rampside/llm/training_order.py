"""Write token sequences in training order as fixed-stride binary shards.

Documents are tokenized and packed into fixed-length sequences. A keyed permutation assigns each
sequence a global slot, and each shard stores a contiguous range of slots. A trainer reads the
shards sequentially for a fully shuffled epoch and can resume from any slot with a single seek.
"""

import hashlib
import json
import logging
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rampside.llm.batches import iter_chunk_slices
from rampside.llm.feistel import permute
from rampside.llm.text import text_or_empty
from rampside.llm.vocabularies import BytePairVocabulary
from rampside.session import shuffle_partitions
from rampside.sources import files
from rampside.sources.workspace import materialize

log = logging.getLogger(__name__)

_MANIFEST = "manifest.json"
_SEQUENCES_PER_BATCH = 256
_MAX_WHITESPACE_RUN = 200_000
_CONTENT_FIELDS = [("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64()))]
_TOKENS_FIELD = ("tokens", pa.binary())
_PACKED_SCHEMA = pa.schema(
    [("part", pa.int64()), ("number", pa.int64()), *_CONTENT_FIELDS, _TOKENS_FIELD]
)
_SLOTTED_SCHEMA = pa.schema([("slot", pa.int64()), *_CONTENT_FIELDS, _TOKENS_FIELD])
_LOCATION_FIELDS = [
    ("slot", pa.int64()),
    ("shard", pa.int64()),
    ("byte_offset", pa.int64()),
]
_INDEX_SCHEMA = pa.schema(
    [*_LOCATION_FIELDS, *_CONTENT_FIELDS, ("sha256", pa.string())]
)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a slot, stored in the manifest alongside the shards."""

    n_sequences: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_of_text: int
    vocabulary: str
    key: str

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    def locate(self, slot: int) -> tuple[int, int]:
        """Return the shard index and the byte offset within that shard for a slot."""
        shard, position = divmod(slot, self.sequences_per_shard)
        return shard, position * self.stride


def write_training_shards(
    docs_df: DataFrame,
    folder: str,
    vocabulary: BytePairVocabulary,
    key: str = "epoch-0",
    sequence_length: int = 4096,
    sequences_per_shard: int = 2048,
) -> DataFrame:
    """Write the shards to a new `folder`, which must be accessible to PyArrow on the executors.

    Returns the shard index with one row per sequence: `slot`, `shard`, `byte_offset`, `n_tokens`
    before padding, the source `doc_ids` and the `sha256` of the sequence bytes.

    The end-of-text id is appended to every document, so a null or empty text yields only that id.
    Rows are not deduplicated, null ids are preserved, and long texts span multiple sequences.
    Each input partition is packed in row order and its last sequence is padded with end-of-text,
    so the output is byte-identical for the same partitions and key.
    Empty input produces a manifest but no shards.
    """
    spark = docs_df.sparkSession
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    pack = partial(_pack_partition, vocabulary, sequence_length)
    packed_df = materialize(
        texts_df.mapInArrow(pack, from_arrow_schema(_PACKED_SCHEMA))
    )

    partition_counts = dict(packed_df.groupBy("part").count().collect())
    sizes = [
        partition_counts.get(i, 0) for i in range(max(partition_counts, default=0) + 1)
    ]
    layout = ShardLayout(
        n_sequences=sum(sizes),
        sequence_length=sequence_length,
        sequences_per_shard=sequences_per_shard,
        dtype=vocabulary.dtype.str,
        end_of_text=vocabulary.end_of_text,
        vocabulary=vocabulary.name,
        key=key,
    )
    # Slots are contiguous, so balanced, shard-aligned range partitions need no sampling.
    n_shards = max(1, layout.n_shards)
    n_partitions = min(n_shards, shuffle_partitions(spark))
    partition_id = F.expr(
        f"int((slot DIV {sequences_per_shard}) * {n_partitions} DIV {n_shards})"
    )
    assign_slots = partial(_assign_slots, layout, np.cumsum([0, *sizes]))
    write_shards = partial(_write_shards, layout, files.qualify_path(spark, folder))
    index_df = (
        packed_df.mapInArrow(assign_slots, from_arrow_schema(_SLOTTED_SCHEMA))
        .repartitionById(n_partitions, partition_id)
        .sortWithinPartitions("slot")
        .mapInArrow(write_shards, from_arrow_schema(_INDEX_SCHEMA))
    )
    index_df.write.parquet(files.join(folder, "index"))
    files.write_text(
        spark, files.join(folder, _MANIFEST), json.dumps(asdict(layout), indent=2)
    )
    log.info("wrote %d sequences to %s", layout.n_sequences, folder)
    return spark.read.schema(index_df.schema).parquet(files.join(folder, "index"))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the token ids of each sequence in training order, starting at `first_slot`.

    The manifest is written last, so reading an incomplete folder fails.
    """
    filesystem, root = FileSystem.from_uri(str(folder))
    with filesystem.open_input_stream(f"{root}/{_MANIFEST}") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    first_shard, offset = layout.locate(min(first_slot, layout.n_sequences))
    for shard in range(first_shard, layout.n_shards):
        with filesystem.open_input_file(f"{root}/{_shard_name(shard)}") as stream:
            stream.seek(offset if shard == first_shard else 0)
            while record := stream.read(layout.stride):
                yield np.frombuffer(record, layout.dtype)


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _rows_to_batches(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    for batch_rows in batched(rows, _SEQUENCES_PER_BATCH):
        yield pa.record_batch([list(column) for column in zip(*batch_rows)], schema)


def _batches_to_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _SEQUENCES_PER_BATCH):
            yield from batch.slice(start, _SEQUENCES_PER_BATCH).to_pylist()


def _pack_partition(
    vocabulary: BytePairVocabulary, length: int, batches: Batches
) -> Batches:
    """Pack one input partition into sequences tagged with the partition id and sequence number."""
    partition_id = TaskContext.get().partitionId()
    numbered = enumerate(_iter_sequences(vocabulary, length, batches))
    return _rows_to_batches(
        ((partition_id, i, *sequence) for i, sequence in numbered), _PACKED_SCHEMA
    )


def _iter_sequences(
    vocabulary: BytePairVocabulary, length: int, batches: Batches
) -> Iterator[tuple]:
    """Pack tokens into fixed-length sequences, yielding (token count, document ids, bytes)."""
    sequence = np.empty(length, vocabulary.dtype)
    n_tokens, doc_ids = 0, []
    for doc_id, tokens in _tokenize(vocabulary, batches):
        while tokens.size:
            head = tokens[: length - n_tokens]
            tokens = tokens[length - n_tokens :]
            sequence[n_tokens : n_tokens + head.size] = head
            n_tokens += head.size
            doc_ids.append(doc_id)
            if n_tokens == length:
                yield n_tokens, doc_ids, sequence.tobytes()
                n_tokens, doc_ids = 0, []
    if n_tokens:
        sequence[n_tokens:] = vocabulary.end_of_text
        yield n_tokens, doc_ids, sequence.tobytes()


def _tokenize(
    vocabulary: BytePairVocabulary, batches: Batches
) -> Iterator[tuple[int, np.ndarray]]:
    encoding = vocabulary.encoding()
    end_of_text = np.uint32([vocabulary.end_of_text])
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            for doc_id, text in zip(*batch[chunk].to_pydict().values()):
                parts = _split_long_whitespace(text)
                tokens = [
                    encoding.encode_to_numpy(part, disallowed_special=())
                    for part in parts
                ]
                yield doc_id, np.concatenate([*tokens, end_of_text])


def _split_long_whitespace(text: str) -> list[str]:
    """Split text within whitespace runs long enough to overflow the pre-tokenization regex."""
    offsets = range(_MAX_WHITESPACE_RUN, len(text), _MAX_WHITESPACE_RUN)
    split_points = [
        pos for pos in offsets if text[pos - _MAX_WHITESPACE_RUN : pos + 1].isspace()
    ]
    return [text[start:stop] for start, stop in pairwise([0, *split_points, len(text)])]


def _assign_slots(
    layout: ShardLayout, first_of_part: np.ndarray, batches: Batches
) -> Batches:
    """Assign slots and compress the token ids, which Spark's shuffle codec compresses poorly."""
    codec = pa.Codec("zstd", 3)
    for input_batch in batches:
        for batch in (
            input_batch[chunk]
            for chunk in iter_chunk_slices(input_batch["tokens"], 1 << 22)
        ):
            indices = (
                first_of_part[batch["part"].to_numpy()] + batch["number"].to_numpy()
            )
            slots = permute(indices, layout.n_sequences, layout.key)
            tokens = [
                codec.compress(raw, asbytes=True) for raw in batch["tokens"].to_pylist()
            ]
            yield pa.record_batch(
                [slots, batch["n_tokens"], batch["doc_ids"], tokens], _SLOTTED_SCHEMA
            )


def _write_shards(layout: ShardLayout, folder: str, batches: Batches) -> Batches:
    """Stream sequences, already sorted by slot, to shard files and yield their index rows.

    Each shard is written to a temporary file and renamed once complete. Every attempt writes the
    same bytes, so writes are idempotent under task retries and speculative execution.
    """
    filesystem, root = FileSystem.from_uri(folder)

    def write_shard(shard: int, rows: Iterator[dict]) -> Iterator[tuple]:
        tmp_path = f"{root}/.{_shard_name(shard)}.{TaskContext.get().taskAttemptId()}"
        with filesystem.open_output_stream(
            tmp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for row in rows:
                tokens = pa.decompress(row["tokens"], layout.stride, "zstd")
                stream.write(tokens)
                location = row["slot"], *layout.locate(row["slot"])
                yield *location, row["n_tokens"], row["doc_ids"], hashlib.sha256(
                    tokens
                ).hexdigest()
        filesystem.move(tmp_path, f"{root}/{_shard_name(shard)}")

    for shard, rows in groupby(
        _batches_to_rows(batches), lambda row: layout.locate(row["slot"])[0]
    ):
        yield from _rows_to_batches(write_shard(shard, rows), _INDEX_SCHEMA)
