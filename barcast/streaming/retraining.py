"""Live forecasting job that retrains and replaces drifting models while it runs.

Bar time is divided into fixed-length cycles. A cycle is evaluated once all its bars have arrived, and any model it
promotes serves from the next cycle on. Serving and retraining share data only through single-writer tables:

* serving appends to ``documents`` and ``examples``, and reloads ``replacements`` for each cycle in a micro-batch;
* retraining reads a cycle's examples and appends the evaluation results to ``cycles``. ``known`` and
  ``replacements`` are then updated from those results.

Every write is tagged with its micro-batch id or cycle number, so either side can stop at any point and resume.
"""

from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.clock import add_minutes, time_bucket_index, time_bucket_start
from barcast.functions.columns import ColumnOrName
from barcast.functions.moments import aggregate_moments, merge_moments
from barcast.market import BAR_KEY, PRICES, DEFAULT_TIMING, Timing
from barcast.operators.latest import keep_latest
from barcast.operators.repeats import rebalance_by_key, may_have_hot_keys, repeat_rows
from barcast.plans.drift import DriftPolicy, evaluate_challengers
from barcast.plans.examples import build_horizon_examples
from barcast.schemas import LIVE_DOCUMENTS, SAVED_MODELS
from barcast.scratch import cached
from barcast.session import configured
from barcast.sinks.model_store import as_saved_models
from barcast.sinks.stream_table import StreamTable
from barcast.sinks.table import Table, column_types
from barcast.sources.history import get_deduplicated_history_bars
from barcast.sources.models import SAVE_ORDER
from barcast.streaming.event_time import is_heartbeat, pair_versions, quarantine_writer
from barcast.streaming.finishing import for_each_finalized_batch
from barcast.streaming.forecasts import build_live_documents
from barcast.streaming.runner import run

DEFAULT_POLICY = DriftPolicy()
LIVE_EXAMPLES = (
    "symbol string, bar_time timestamp_ntz, open_price double, high_price double, low_price double, "
    "close_price double, label double, cycle bigint"
)

# Examples are small on disk but expensive to process. Files of the default size would leave most cores idle.
_EXAMPLE_FILE_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


class Retrainer:
    """Evaluates cycles and replaces drifting models. The history is read only once, when the target is new."""

    def __init__(
        self, history: DataFrame, models: DataFrame, target: str, policy: DriftPolicy
    ) -> None:
        spark = history.sparkSession
        self._history = history
        self._saved_models = models.select(*column_types(SAVED_MODELS))
        self._policy = policy
        self.examples = Table(spark, f"{target}/examples", partition_by="cycle").create(
            LIVE_EXAMPLES
        )
        self.replacements = Table(spark, f"{target}/replacements").create(SAVED_MODELS)
        self.known = Table(spark, f"{target}/known")
        self.cycles = Table(spark, f"{target}/cycles", partition_by="cycle")

    def serving_models(self) -> DataFrame:
        return self._saved_models.unionByName(self.replacements.read())

    def add_examples(self, pairs: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's distinct pairs to their cycle partitions, and drop those of evaluated cycles."""
        examples = pairs.filter("earlier IS NOT NULL").select(
            *BAR_KEY,
            "earlier.*",
            F.col("close_price").alias("label"),
            self.cycle_of("bar_time").alias("cycle"),
        )
        last_evaluated_cycle = self.cycles.last_batch_id()
        with configured(pairs.sparkSession, _EXAMPLE_FILE_SETTINGS):
            self.examples.append(
                examples,
                batch_id,
                dropping=lambda cycle: int(cycle) <= last_evaluated_cycle,
            )

    def cycle_of(self, time_col: ColumnOrName) -> Column:
        return time_bucket_index(time_col, self._policy.cycle_minutes)

    def judge_cycles_before(self, open_cycle: int) -> None:
        """Complete any interrupted update, then evaluate the cycles with examples before ``open_cycle``, in order."""
        if not self.cycles.exists():
            examples = rebalance_by_key(
                build_horizon_examples(get_deduplicated_history_bars(self._history)),
                "symbol",
            )
            self.known.publish(
                examples.groupBy("symbol").agg(
                    aggregate_moments([*PRICES, "label"]).alias("moments")
                )
            )
            self.cycles.create(self._verdicts(self.examples.read(), cycle=0).schema)
        self._apply_last_cycle()
        for cycle in sorted(map(int, self.examples.partitions())):
            if self.cycles.last_batch_id() < cycle < open_cycle:
                self.cycles.append(
                    self._verdicts(_read_cycle_partition(self.examples, cycle), cycle),
                    cycle,
                )
                self._apply_last_cycle()

    def _verdicts(self, recent_examples: DataFrame, cycle: int) -> DataFrame:
        evaluations = evaluate_challengers(
            recent_examples, self.serving_models(), self.known.read(), self._policy
        )
        return evaluations.withColumn("cycle", F.lit(cycle).cast("bigint"))

    def _apply_last_cycle(self) -> None:
        cycle = self.cycles.last_batch_id()
        if cycle == self.known.last_batch_id():
            return
        evaluations = _read_cycle_partition(self.cycles, cycle)
        saved_at = F.greatest("last_bar", add_minutes("serving.saved_at", 1))
        promoted_models = as_saved_models(
            evaluations.filter("swapped"), "horizon_close", saved_at
        )
        self.replacements.merge(
            promoted_models.select(self._saved_models.columns),
            _merge_latest_models,
            cycle,
        )
        self.known.merge(
            evaluations.select("symbol", F.col("recent").alias("moments")),
            _merge_moments,
            cycle,
        )


def _read_cycle_partition(table: Table, cycle: int) -> DataFrame:
    return table.read(lambda partition_value: int(partition_value) == cycle)


def _merge_latest_models(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    return keep_latest(stored.unionByName(fresh), ["symbol"], SAVE_ORDER)


def _merge_moments(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    return (
        stored.unionByName(fresh)
        .groupBy("symbol")
        .agg(merge_moments(F.collect_list("moments")).alias("moments"))
    )


def forecast_and_retrain(
    messages: DataFrame,
    history: DataFrame,
    models: DataFrame,
    locations: DataFrame,
    target: str,
    policy: DriftPolicy = DEFAULT_POLICY,
    timing: Timing = DEFAULT_TIMING,
    live: bool = False,
) -> DataFrame:
    """Serve forecast documents while a background thread retrains, and return the evaluations of all cycles.

    With ``live``, serving never waits for retraining. Otherwise it does, so that evaluations and documents do not
    depend on micro-batch boundaries. The last cycle is evaluated once a heartbeat has passed its end.
    """
    spark = messages.sparkSession
    documents = StreamTable(spark, f"{target}/documents", LIVE_DOCUMENTS)
    heartbeats = StreamTable(spark, f"{target}/heartbeats", "arrived_at timestamp_ntz")
    retrainer = Retrainer(history, models, target, policy)

    with ThreadPoolExecutor(max_workers=1, thread_name_prefix="retraining") as pool:
        evaluation_future: Future = pool.submit(retrainer.judge_cycles_before, 0)

        def serve_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal evaluation_future
            may_be_skewed = may_have_hot_keys(batch_df, BAR_KEY, "n_copies")
            with cached(pair_versions(batch_df, may_be_skewed)) as pairs:
                retrainer.add_examples(pairs, batch_id)
                # Bars are finalized in time order, so a cycle's first bar means all earlier cycles are complete.
                for (cycle,) in sorted(
                    pairs.select(retrainer.cycle_of("bar_time")).distinct().collect()
                ):
                    if evaluation_future.done() or not live:
                        evaluation_future.result()
                        evaluation_future = pool.submit(
                            retrainer.judge_cycles_before, cycle
                        )
                    if not live:
                        evaluation_future.result()
                    cycle_pairs = pairs.filter(retrainer.cycle_of("bar_time") == cycle)
                    cycle_documents = build_live_documents(
                        cycle_pairs, retrainer.serving_models(), locations
                    )
                    documents.append(
                        repeat_rows(cycle_documents, "n_copies", may_be_skewed),
                        f"{batch_id}-{cycle}",
                    )

        writers = {
            "serving": for_each_finalized_batch(messages, target, timing, serve_batch),
            "quarantine": quarantine_writer(messages, target, timing),
            "heartbeats": heartbeats.writer(
                messages.filter(is_heartbeat()).select("arrived_at")
            ),
        }
        run(spark, target, live, **writers)
        evaluation_future.result()

    open_cycle_df = heartbeats.read().agg(
        retrainer.cycle_of(add_minutes(F.max("arrived_at"), -timing.lateness_minutes))
    )
    # A stopped live job may have recorded a heartbeat without yet serving the bars that precede it.
    if not live:
        retrainer.judge_cycles_before(open_cycle_df.first()[0] or 0)
    return retrainer.cycles.read().select(
        time_bucket_start("cycle", policy.cycle_minutes).alias("cycle_start"),
        "symbol",
        "last_bar",
        "serving.model_id",
        F.col("recent.n").alias("n_live_examples"),
        "live_rmse",
        "naive_rmse",
        "drifting",
        "serving_test_rmse",
        "challenger_test_rmse",
        "swapped",
    )
