"""Parse formatted conversations to verify a lossless round trip and a correct loss mask."""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from slotcast.llm.batches import rebatch_by_text_size
from slotcast.llm.chat import INSTRUCT_TEMPLATE, Template, unescape

_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "valid": pa.bool_(),
        "complete": pa.bool_(),
    }
)


def audit_formatted(
    formatted_df: DataFrame, template: Template = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Compute one row of digests per conversation, using only ``format_conversations`` output.

    ``n_turns`` and ``turns_sha256`` (over each role and text, both followed by a line feed) come
    from parsing the formatted text. ``loss_chars`` and ``loss_sha256`` cover the unescaped text
    under the loss mask. Lengths are in code points. Hashing is sequential, so the parts of a long
    conversation are shuffled to the same partition and streamed through the hash in order.
    """
    multipart_df = formatted_df.where("n_parts > 1").repartition("conv_id")
    ordered_df = formatted_df.where("n_parts = 1").union(
        multipart_df.sortWithinPartitions("conv_id", "part")
    )
    return ordered_df.mapInArrow(
        partial(_audit_partition, template=template), from_arrow_schema(_AUDIT_SCHEMA)
    )


def _audit_partition(
    batches: Iterator[pa.RecordBatch], template: Template
) -> Iterator[pa.RecordBatch]:
    parts = (
        part for batch in rebatch_by_text_size(batches) for part in batch.to_pylist()
    )
    audits = (
        _audit_conversation(conv_parts, template)
        for _, conv_parts in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(audits, 10_000):
        yield pa.RecordBatch.from_pylist(rows, _AUDIT_SCHEMA)


def _audit_conversation(parts: Iterable[dict], template: Template) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        for role, text in template.read(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        loss_text = "".join(
            unescape(segment["text"]) for segment in part["segments"] if segment["loss"]
        )
        loss_hash.update(loss_text.encode())
        totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(part["text"])
        totals |= {name: part[name] for name in ("conv_id", "valid", "complete")}
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
