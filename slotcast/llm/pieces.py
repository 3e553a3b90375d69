"""SentencePiece encoding with reproducibly sampled segmentations, and lossless decoding."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from slotcast.frames import require_columns
from slotcast.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    slice_rows_by_size,
    flatten_string_array,
    to_list_array,
)
from slotcast.llm.lattice import UNKNOWN_BYTES, Lattice
from slotcast.llm.steps import repartition_if_few_files


def encode_pieces(
    docs: DataFrame,
    lattice: Lattice,
    key_cols: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add ``piece_ids``, a segmentation of each full ``text`` sampled from ``lattice``.

    Sampling depends only on the text, ``key_cols`` and ``seed``, so the ids are deterministic
    across task retries, partitionings and duplicate rows. To resample, change the seed or include
    an epoch in the key. Null keys are treated like any other value.

    As in SentencePiece, a space is prepended to the text. No normalization is applied, and BOS/EOS
    pieces are neither added nor parsed from the text. Null text gives null and empty text gives an
    empty array. An existing ``piece_ids`` column is overwritten. Empty input gives empty output.
    """
    require_columns(docs, ["text", *key_cols], "The documents")

    @arrow_udf("array<int>")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, seeds in batches:
            for row_slice in slice_rows_by_size(pc.binary_length(texts)):
                yield encode_batch(
                    texts[row_slice],
                    seeds[row_slice].to_numpy().view(np.uint64),
                    lattice,
                )

    row_seed = xxhash64(lit(seed), *key_cols)
    return repartition_if_few_files(docs).withColumn(
        "piece_ids", encode(col("text").cast("string"), row_seed)
    )


def decode_pieces(
    encoded_df: DataFrame, lattice: Lattice, output_col: str = "decoded"
) -> DataFrame:
    """Decode ``piece_ids`` to text and write it to ``output_col``.

    Ids from ``encode_pieces`` round-trip exactly, including null and empty texts. For other ids,
    control pieces decode to nothing, while null ids, unknown ids and invalid UTF-8 become the
    replacement character. An existing ``output_col`` is overwritten. Empty input gives empty output.
    """
    require_columns(encoded_df, ["piece_ids"], "The encoded documents")
    piece_bytes = lattice.spellings

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in slice_rows_by_size(ids.value_lengths()):
                yield decode_batch(ids[row_slice], piece_bytes)

    return encoded_df.withColumn(output_col, decode("piece_ids"))


def encode_batch(texts: pa.Array, seeds: np.ndarray, lattice: Lattice) -> pa.Array:
    """Encode a batch of texts, each with its own seed."""
    data, offsets = flatten_string_array(texts)
    is_non_empty = np.diff(offsets) > 0
    prefixed_data = np.insert(data, offsets[:-1][is_non_empty], ord(" "))
    return to_list_array(
        *lattice.sample(prefixed_data, offsets + sizes_to_offsets(is_non_empty), seeds),
        texts.is_null()
    )


def decode_batch(ids: pa.Array, piece_bytes: pa.Array) -> pa.Array:
    """Decode a batch of piece id lists to strings."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(piece_bytes)))
    data, piece_offsets = flatten_string_array(
        piece_bytes.take(valid_ids).fill_null(UNKNOWN_BYTES)
    )
    raw_texts = to_binary_array(
        data, piece_offsets[sizes_to_offsets(ids.value_lengths().fill_null(0))]
    )
    texts = [
        text.removeprefix(b" ").decode(errors="replace")
        for text in raw_texts.to_pylist()
    ]
    return pa.array(texts, pa.string(), mask=np.asarray(ids.is_null()))
