"""Fit many candidate models on many training sets at once.

``keys`` identify the training set of a row or candidate: a period and, optionally, a fold or queue.
Spark counts each set, fits its scaler and bin edges, and bins it once. Then:

- A set with at most ``block_rows`` rows forms one block, which is replicated to each of its
  learners. This scales cheaply to a thousand candidates or a million queues.
- Larger sets are partitioned across the cluster, and their learners share each pass over the data.

Both strategies produce the same trees.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType

from slotcast.errors import ConfigurationError
from slotcast.frames import (
    aggregate,
    cached,
    null_safe_join,
    observe,
    select,
    union_all,
)
from slotcast.functions.sql import literal, is_in
from slotcast.models.blocks import (
    BLOCK_CACHE_CONF,
    BLOCK_WRITE_OPTIONS,
    SMALL_BATCH_CONF,
    binned_blocks,
    fit_bin_edges,
)
from slotcast.models.params import (
    DEFAULT_PARAMS,
    FIT_RESULT_SCHEMA,
    LEARNER_COLUMNS,
    PARAM_CONSTRAINTS,
    LearnerSpec,
    TuningConfig,
)
from slotcast.models.single import fit_in_task
from slotcast.models.spread import DistributedBoosting
from slotcast.operators.scaling import fit_scalers
from slotcast.settings import OBJECTIVES, TARGETS, Keys
from slotcast.sizing import scale_parallelism, override_spark_conf
from slotcast.sources.folders import scratch_folder
from slotcast.sources.schemas import DOUBLE, INT, LONG, STRING, schema
from slotcast.sources.tables import write_table

SETS_PER_PASS = 8
LEARNERS_PER_PASS = 24
TASKS_PER_CORE = 16
BLOCKS_PER_TASK = 10
# To use all cores, a large set is split into up to this multiple of its minimum block count.
MAX_SUBDIVISION = 2
# Each block is stored as this many rows to limit memory use. Spark holds per-task buffers of several
# times the row size until a few seconds after a task ends, and the next pass starts before then.
PIECES_PER_BLOCK = 3

SCALER_SCHEMA = schema(
    features=ArrayType(STRING), means=ArrayType(DOUBLE), scales=ArrayType(DOUBLE)
)

# A model's nodes, ordered by tree. Tree 0 is a single leaf with the base prediction. ``left`` is
# the index of the child for standardized values <= ``threshold``; the right child is ``left + 1``.
# A leaf points to itself. ``rows`` and ``total`` are the node's row count and gradient sum.
NODE_SCHEMA = schema(
    tree_no=INT,
    feature=INT,
    threshold=DOUBLE,
    left=INT,
    value=DOUBLE,
    rows=LONG,
    total=DOUBLE,
    gain=DOUBLE,
)

# Builds the ``LearnerSpec`` fields from a set's row and one ``learners`` element aliased as ``own``.
_LEARNER_STRUCT = f"""struct(set_no, learner_no AS learner_no, own.entries.trees AS sizes,
    {", ".join(f"own.params.{name} AS {name}" for name in LEARNER_COLUMNS)})"""


def prepare_training_rows(
    rows: DataFrame, series_keys: Keys, held_out: str = "false"
) -> DataFrame:
    """Add ``row_hash`` and ``held_out`` columns. Held-out rows are scored but never trained on.

    Trees subsample rows by hash, so sampling does not depend on partitioning.
    """
    row_hash = f"xxhash64({', '.join([*series_keys, 'interval_start'])})"
    return select(rows, "*", row_hash=row_hash, held_out=held_out)


@contextmanager
def fit_candidate_models(
    rows: DataFrame,
    candidates: DataFrame,
    keys: Keys,
    features: Sequence[str],
    tuning: TuningConfig = TuningConfig(),
) -> Iterator[DataFrame]:
    """Yield a DataFrame of candidates with their fitted models: the set's scaler and ``nodes``.

    Write the result before the context exits. ``rows`` must come from ``prepare_training_rows``.
    Candidates whose set has no training rows are omitted.
    """
    scaled_threshold = "(get(cuts[node.feature], node.bin) - means[node.feature]) / scales[node.feature]"
    fields = {name: f"node.{name}" for name in NODE_SCHEMA.names}
    fields["threshold"] = f"coalesce({scaled_threshold}, double('inf'))"
    fields_sql = ", ".join(f"{sql} AS {name}" for name, sql in fields.items())
    with _training_resources(rows) as scratch_dir:
        results_df = _Trainer(
            rows, keys, features, tuning, scratch_dir, keep_nodes=True
        ).run(candidates)
        nodes_expr = f"transform(nodes, node -> struct({fields_sql}))"
        yield select(results_df, "candidate.*", *SCALER_SCHEMA.names, nodes=nodes_expr)


@contextmanager
def scored_candidates(
    rows: DataFrame,
    candidates: DataFrame,
    keys: Keys,
    features: Sequence[str],
    tuning: TuningConfig = TuningConfig(),
) -> Iterator[DataFrame]:
    """Like ``fit_candidate_models``, but yield ``fit_mae`` and held-out ``val_mae``, not models."""
    with _training_resources(rows) as scratch_dir:
        results_df = _Trainer(
            rows, keys, features, tuning, scratch_dir, keep_nodes=False
        ).run(candidates)
        yield select(results_df, "candidate.*", "fit_mae", "val_mae")


@contextmanager
def _training_resources(rows: DataFrame) -> Iterator[str]:
    """Yield a scratch directory and scale parallelism for all training steps, including scalers."""
    spark = rows.sparkSession
    with scratch_folder(spark, "training") as scratch_dir, scale_parallelism(
        spark, rows.count()
    ):
        yield scratch_dir


class _Trainer:
    def __init__(
        self,
        rows: DataFrame,
        keys: Keys,
        features: Sequence[str],
        tuning: TuningConfig,
        scratch_dir: str,
        keep_nodes: bool,
    ):
        label_cols = [target.column for target in TARGETS]
        self.rows = select(rows, *keys, *features, *label_cols, "row_hash", "held_out")
        self.spark = rows.sparkSession
        self.keys = list(keys)
        self.features = features
        self.tuning = tuning
        self.folder = scratch_dir
        self.keep_nodes = keep_nodes
        self.cores = self.spark.sparkContext.defaultParallelism

    def run(self, candidates: DataFrame) -> DataFrame:
        """Return each ``candidate`` with its scaler, bin edges and ``FIT_RESULT_SCHEMA`` columns."""
        is_large = f"group_rows > {self.tuning.block_rows}"
        observed_df, observation = observe(
            self._sets(candidates),
            small_periods=f"collect_set(IF({is_large}, NULL, period))",
            small_learners=f"coalesce(sum(IF({is_large}, 0, size(learners))), 0)",
            large_rows=f"sum(IF({is_large}, group_rows, 0))",
            broken_rule="min(broken_rule)",
        )
        with override_spark_conf(self.spark, SMALL_BATCH_CONF):
            sets = write_table(observed_df, f"{self.folder}/sets")
        if violated_constraint := observation.get["broken_rule"]:
            raise ConfigurationError(
                f"A candidate does not meet: {violated_constraint}."
            )

        small_sets = sets.where(f"NOT {is_large}")
        results_df = self._fit_small(
            small_sets,
            observation.get["small_periods"],
            observation.get["small_learners"],
        )
        if observation.get["large_rows"]:
            write_small = partial(write_table, results_df, f"{self.folder}/small-fits")
            fit_large = partial(self._fit_large, sets.where(is_large))
            with override_spark_conf(self.spark, BLOCK_CACHE_CONF):
                results_df = union_all(
                    *_run_concurrently(self.spark, [write_small, fit_large])
                )
        entries_df = select(_explode_learners(sets), "*", "inline(entries)")
        return results_df.join(entries_df, ["set_no", "learner_no", "trees"])

    def _sets(self, candidates: DataFrame) -> DataFrame:
        """Return one row per set with its ID, size, scaler, bin edges and candidates by learner."""
        keys, tuning = self.keys, self.tuning
        with_defaults = {
            name: f"coalesce({name}, {literal(default)})"
            for name, default in DEFAULT_PARAMS.items()
        }
        params_sql = ", ".join(
            f"{with_defaults.get(name, name)} AS {name}" for name in LEARNER_COLUMNS
        )
        candidate_struct = f"struct({', '.join(candidates.columns)}) AS candidate"
        violation_cases = " ".join(
            f"WHEN NOT ({constraint}) THEN {literal(constraint)}"
            for constraint in PARAM_CONSTRAINTS
        )
        learners_df = aggregate(
            candidates.repartition(*keys),
            [*keys, f"struct({params_sql}) AS params"],
            entries=f"collect_list(struct({with_defaults['n_estimators']} AS trees, {candidate_struct}))",
            broken_rule=f"min(CASE {violation_cases} END)",
        )
        learners_by_set_df = aggregate(
            learners_df,
            keys,
            learners="collect_list(struct(params, entries))",
            broken_rule="min(broken_rule)",
        )
        train_df = self.rows.where("NOT held_out")
        scalers_df = fit_scalers(self.rows, keys, self.features, "NOT held_out")
        bin_edges_df = fit_bin_edges(
            train_df, keys, self.features, tuning.max_bins, tuning.value_bits
        )
        sets = null_safe_join(
            null_safe_join(scalers_df, bin_edges_df, keys), learners_by_set_df, keys
        )
        return select(sets, "*", set_no="monotonically_increasing_id()")

    def _fit_small(
        self, sets: DataFrame, periods: Sequence[str], learners: int
    ) -> DataFrame:
        period_rows = self.rows.where(is_in("period", periods))
        rows = null_safe_join(
            period_rows, select(sets, *self.keys), self.keys, "left_semi"
        )
        blocks = binned_blocks(
            *(select(df, "*", block="0") for df in (rows, sets)), self.keys
        )
        learner_blocks = blocks.join(
            select(_explode_learners(sets), "set_no", "learner"), "set_no"
        )

        # Fitting is CPU-bound on little data, so partition by learner count rather than data size.
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_tasks = max(
            1, min(learners, max(shuffle_partitions, TASKS_PER_CORE * self.cores))
        )
        decimals = self.tuning.median_decimals
        fit_fn = partial(
            fit_in_task, median_decimals=decimals, keep_nodes=self.keep_nodes
        )
        return learner_blocks.repartition(num_tasks).mapInArrow(
            fit_fn, from_arrow_schema(FIT_RESULT_SCHEMA)
        )

    def _fit_large(self, sets: DataFrame) -> DataFrame:
        """Fit large sets in batches, writing each batch's results to limit driver memory."""
        path = f"{self.folder}/large-fits"
        set_specs_df = select(
            sets,
            *self.keys,
            "set_no",
            "group_rows",
            "features",
            "cuts",
            bins="transform(cuts, own -> size(own) + 1)",
            learners=f"transform(learners, (own, learner_no) -> {_LEARNER_STRUCT})",
        )
        for set_batch in batched(set_specs_df.toLocalIterator(), SETS_PER_PASS):
            blocks, num_tasks = self._spread_blocks(set_batch)
            with cached(blocks.repartitionById(num_tasks, "block")) as cached_blocks:
                jobs = [
                    partial(self._boost, cached_blocks, num_tasks, set_batch, objective)
                    for objective in OBJECTIVES
                ]
                results = pa.Table.from_batches(
                    sum(_run_concurrently(self.spark, jobs), [])
                )
            self.spark.createDataFrame(results).coalesce(1).write.mode(
                "append"
            ).parquet(path)
        return self.spark.read.schema(from_arrow_schema(FIT_RESULT_SCHEMA)).parquet(
            path
        )

    def _boost(
        self,
        blocks: DataFrame,
        num_tasks: int,
        set_batch: Sequence[Row],
        objective: str,
    ) -> list[pa.RecordBatch]:
        """Train the learners of one objective, so they never wait on another's median passes."""
        first_bins = {row.set_no: np.cumsum([0, *row.bins]) for row in set_batch}
        learners = (
            LearnerSpec(**spec.asDict()) for row in set_batch for spec in row.learners
        )
        objective_learners = [
            learner for learner in learners if learner.objective == objective
        ]
        boosting_args = (self.tuning.median_decimals, f"{self.folder}/{objective}")
        results = []
        for learner_batch in batched(objective_learners, LEARNERS_PER_PASS):
            set_ids = {learner.set_no for learner in learner_batch}
            batch_blocks = (
                blocks
                if len(set_ids) == len(set_batch)
                else blocks.where(is_in("set_no", set_ids))
            )
            boosting = DistributedBoosting(
                batch_blocks, num_tasks, learner_batch, *boosting_args
            )
            results.append(
                pa.RecordBatch.from_pylist(
                    boosting.run(first_bins, self.keep_nodes), FIT_RESULT_SCHEMA
                )
            )
        return results

    def _spread_blocks(self, set_batch: Sequence[Row]) -> tuple[DataFrame, int]:
        """Write large sets as consecutively numbered blocks; return the blocks and task count."""
        min_blocks = [
            math.ceil(row.group_rows / self.tuning.block_rows) for row in set_batch
        ]
        subdivision = min(max(self.cores // sum(min_blocks), 1), MAX_SUBDIVISION)
        total_blocks = subdivision * sum(min_blocks)
        piece_counts = [PIECES_PER_BLOCK * subdivision * count for count in min_blocks]
        predicates, set_cases, block_cases = [], [], []
        for row, offset, count in zip(
            set_batch, accumulate(piece_counts, initial=0), piece_counts
        ):
            predicates.append(
                " AND ".join(f"{key} <=> {literal(row[key])}" for key in self.keys)
            )
            block_cases.append(
                f"WHEN {predicates[-1]} THEN int({offset} + pmod(hash(row_hash), {count}))"
            )
            set_cases.append(f"WHEN {predicates[-1]} THEN {row.set_no}L")
        set_no_expr, block_expr = (
            f"CASE {' '.join(cases)} END" for cases in (set_cases, block_cases)
        )
        rows = select(
            self.rows.where(" OR ".join(predicates)),
            "*",
            set_no=set_no_expr,
            block=block_expr,
        )
        binned_df = binned_blocks(rows, set_batch, self.keys)
        blocks = write_table(binned_df, f"{self.folder}/blocks", **BLOCK_WRITE_OPTIONS)
        return blocks, max(
            min(total_blocks, self.cores), math.ceil(total_blocks / BLOCKS_PER_TASK)
        )


def _explode_learners(sets: DataFrame) -> DataFrame:
    """Return one row per set and learner, with a ``learner`` struct and candidate ``entries``."""
    exploded_df = select(
        sets, "* EXCEPT (learners)", "posexplode(learners) AS (learner_no, own)"
    )
    return select(exploded_df, "* EXCEPT (own)", "own.entries", learner=_LEARNER_STRUCT)


def _run_concurrently(spark: SparkSession, jobs: Sequence[Callable]) -> list:
    """Run jobs in separate threads so that each can use the cores the others leave idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
