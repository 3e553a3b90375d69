"""Queries that run the operators on full tables with production settings, some with reference SQL.

Each query takes a SparkSession and the directory containing the ``documents``, ``labels`` and
``embeddings`` tables.
"""

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from slotcast.frames import select, with_columns
from slotcast.functions.sql import literal, lookup
from slotcast.llm.lattice import Lattice
from slotcast.llm.lines import dedup_lines
from slotcast.llm.max_score import quantize, top_k
from slotcast.llm.mixing import WILDCARD, Mixture, mix_sources
from slotcast.llm.multi_index import build_index, nearest_neighbours
from slotcast.llm.near_duplicates import near_duplicate_groups
from slotcast.llm.pieces import decode_pieces, encode_pieces
from slotcast.llm.steps import select_id_and_text
from slotcast.llm.substrings import dedup_substrings
from slotcast.llm.token_counts import count_tokens
from slotcast.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from slotcast.sources.folders import get_shared_folder

TOKENIZER_FILE = "piece_bpe_32k.model"
SAMPLING_ALPHA = 0.5
CONTEXT_TOKENS = 4096

# Holdout split: the labels of one third of the documents are excluded from training.
IS_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"

# Training mixture configuration. Unlisted sources default to the web domain.
DOMAINS = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9"),
    "encyclopedias": ("src10",),
}
DEFAULT_MIXTURE = Mixture(
    weights={
        ("web",): 0.45,
        ("books",): 0.22,
        ("news",): 0.18,
        ("encyclopedias",): 0.15,
        (WILDCARD, "en"): 4,
        ("web", WILDCARD, "src0"): 3,
    },
    share=1.0,
    max_epochs=2,
)

TOP_INNER_PRODUCTS_SQL = """
WITH quantized AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.weights, v.weights)::BIGINT AS score
    FROM quantized q JOIN quantized v ON v.vec_id != q.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one to keep."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from the documents."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings that duplicate earlier ones from the documents."""
    return dedup_substrings(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = select_id_and_text(read_table(spark, data_dir, "documents"))
    scored_df = score_toxicity(docs, fit_toxicity_model(spark, data_dir))
    return scored_df.select(
        "doc_id", expr(IS_HELD_OUT).alias("held_out"), "score", "predicted"
    )


def cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours for every 50th embedding."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id % 50 = 0"), k=5
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten inner products for every 100th quantized embedding."""
    vectors_df = quantize(read_table(spark, data_dir, "embeddings"), scale=1024)
    return top_k(vectors_df.filter("vec_id % 100 = 0"), vectors_df, k=10)


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled piece ids and whether they decode to the original text."""
    return encode_and_verify(read_table(spark, data_dir, "documents"))


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the documents according to ``DEFAULT_MIXTURE``."""
    return mix_by_domain(read_table(spark, data_dir, "documents"), DEFAULT_MIXTURE)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return byte and token counts per document, cached across runs on the same directory."""
    cache_key = hashlib.sha256(data_dir.encode()).hexdigest()
    cache_path = f"{get_shared_folder(spark)}/slotcast/token-cache-{cache_key}"
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(), cache_path
    )
    return select(counts_df, "*", over_limit=f"n_tokens > {CONTEXT_TOKENS}")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer model path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding the holdout set."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(
        f"NOT ({IS_HELD_OUT})"
    )
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels_df)


def mix_by_domain(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Map each document's source to a ``domain``, then resample according to ``mixture``."""
    domain_by_source = {
        source: literal(domain)
        for domain, sources in DOMAINS.items()
        for source in sources
    }
    return mix_sources(
        with_columns(docs, domain=lookup("string(source)", domain_by_source, "'web'")),
        mixture,
    )


def encode_and_verify(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, sampled ``piece_ids``, ``n_pieces`` and a ``lossless`` round-trip flag."""
    lattice = Lattice.load(tokenizer_path(), SAMPLING_ALPHA)
    return select(
        decode_pieces(encode_pieces(select_id_and_text(docs), lattice), lattice),
        "doc_id",
        "piece_ids",
        n_pieces="coalesce(array_size(piece_ids), 0)",
        lossless="decoded <=> text",
    )
