"""Token counting with a cache keyed by content hash and tokenizer, to avoid re-encoding texts."""

import hashlib
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import BinaryType, LongType, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from slotcast.errors import ConfigurationError
from slotcast.frames import aggregate, select
from slotcast.llm.batches import rebatch_by_text_size
from slotcast.llm.steps import (
    keep,
    scratch_tables,
    repartition_if_few_files,
    select_id_and_text,
)
from slotcast.sources.tables import read_optional

CACHE_SCHEMA = StructType().add("digest", BinaryType()).add("n_tokens", LongType())

_LIBRARY_BY_EXTENSION = {".model": "sentencepiece", ".json": "tokenizers"}


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer file's contents, serialized with each task, and the library that loads it."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read a sentencepiece ``.model`` file or a tokenizers ``.json`` file."""
        if Path(path).suffix not in _LIBRARY_BY_EXTENSION:
            raise ConfigurationError(
                f"{path} must end in {' or '.join(_LIBRARY_BY_EXTENSION)}."
            )
        return cls(_LIBRARY_BY_EXTENSION[Path(path).suffix], Path(path).read_bytes())

    @property
    def digest(self) -> str:
        """SHA-256 hash of the library version and file contents, independent of the file path."""
        version_header = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(version_header.encode() + self.content).hexdigest()

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts tokens without added special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            model = SentencePieceProcessor(model_proto=self.content)
            return lambda text: len(model.encode(text))
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def null_as_empty(text: Column) -> Column:
    """Replace null with an empty string, the only normalization that preserves all token counts."""
    return coalesce(text, lit(""))


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_dir: str,
    normalize: Callable[[Column], Column] = null_as_empty,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row's full normalized text.

    ``cache_dir`` must be shared by all executors. It holds one table of content digests and token
    counts per tokenizer version. Only distinct uncached texts are encoded, and their counts are
    appended as a new batch. Concurrent runs may write duplicate entries, which is harmless.

    Null text is treated as empty. Every input row produces an output row, including duplicates and
    rows with a null ID. Other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    tokenizer = TokenizerFile.read(tokenizer_path)
    cache_path = f"{cache_dir}/tokenizer={tokenizer.digest}"
    normalized = repartition_if_few_files(select_id_and_text(docs)).withColumn(
        "text", null_as_empty(normalize(col("text")))
    )
    texts = select(
        normalized, "*", holder="coalesce(doc_id, 0)", digest="unhex(sha2(text, 256))"
    )

    with scratch_tables(spark, "token-counts") as materialize:
        doc_digests = materialize(
            select(texts, "*", n_bytes="bigint(octet_length(text))").drop("text")
        )
        distinct_digests = aggregate(doc_digests, ["digest"], holder="min(holder)")
        cache_misses = materialize(
            distinct_digests.join(
                _read_cached_counts(spark, cache_path), "digest", "anti"
            )
        )
        if not cache_misses.isEmpty():
            # Including holder in the join key avoids skew: duplicates of a text are spread across
            # tasks, and only the one with the lowest ID matches a cache miss.
            uncached_texts = texts.join(
                cache_misses, cache_misses.columns, "left_semi"
            ).dropDuplicates(cache_misses.columns)
            count_partition = partial(_count_partition_tokens, tokenizer=tokenizer)
            new_counts = uncached_texts.select("digest", "text").mapInArrow(
                count_partition, CACHE_SCHEMA
            )
            # Write to a unique directory: concurrent jobs with the same output path share a
            # staging directory and delete each other's uncommitted files.
            new_counts.write.parquet(f"{cache_path}/batch=run-{uuid.uuid4().hex}")

        cached_counts = _read_cached_counts(spark, cache_path).join(
            distinct_digests, "digest", "left_semi"
        )
        counts = materialize(cached_counts.dropDuplicates(["digest"]))
        doc_counts = doc_digests.join(counts, "digest").select(
            "doc_id", "n_bytes", "n_tokens"
        )
        return keep(doc_counts, "token-counts")


def _read_cached_counts(spark: SparkSession, path: str) -> DataFrame:
    return read_optional(spark, path, CACHE_SCHEMA).select(*CACHE_SCHEMA.names)


def _count_partition_tokens(
    batches: Iterator[pa.RecordBatch], tokenizer: TokenizerFile
) -> Iterator[pa.RecordBatch]:
    count = tokenizer.counter()
    for batch in rebatch_by_text_size(batches):
        counts = pa.array(map(count, batch["text"].to_pylist()), pa.int64())
        yield pa.record_batch({"digest": batch["digest"], "n_tokens": counts})
