"""Mergeable weighted quantile sketches for high-cardinality, skewed groups.

Spark's sketches do not support weights, and its exact percentile holds an entire group in memory. Here,
each group's sketch is an array of ``points``, each holding a value and weight per measure. Merging is
lossless. Large sketches are *compressed* by rounding cumulative weights to equal steps, which leaves
most values with zero weight. This shifts any rank by at most half a step, and errors from successive
compressions are additive (Greenwald and Khanna, PODS 2004).

Each group is salted into buckets of bounded size (the ``_stripe`` column), whose sketches are compressed
and merged by tree aggregation. No task collects or sorts more than about ``stripe_rows`` values per group,
regardless of group size. Buckets are assigned by row hash, so results do not depend on partitioning or
retries. Nearly all groups are small enough to skip compression and have exact quantiles.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgauge.functions.literals import aliased, let, struct_of
from crawlgauge.operators.frames import aggregate

# Missing values have zero weight. Using NaN instead of null keeps the array's doubles non-nullable.
_MISSING = "double('NaN')"
_WEIGHTED_VALUES_TYPE = "array<struct<value: double, weight: double>>"


@dataclass(frozen=True)
class Summariser:
    """Aggregates rows into mergeable states: a sketch (``points``) of ``values`` and a total for each of ``sums``.

    Attributes:
        rank_error: Maximum rank error of a quantile, as a fraction of the group's total weight.
            The bound still holds after states are merged into coarser groups.
    """

    values: Sequence[str]
    sums: Sequence[str] = ()
    rank_error: float = 0.0009
    stripe_rows: int = 1 << 17

    def summarise(
        self,
        df: DataFrame,
        group_keys: Sequence[str],
        weight: str,
        row_key_sql: str,
        max_group_rows: int,
        sum_exprs: Mapping[str, str] | None = None,
        window_keys: Sequence[str] = (),
        deal_by: Sequence[str] = (),
    ) -> DataFrame:
        """Build one state per group, ignoring null and NaN values.

        Args:
            weight: SQL for a positive integer weight. Rows with a null weight contribute only to the sums.
            row_key_sql: SQL expressions that uniquely identify a row within its group.
            max_group_rows: Upper bound on the largest group's row count. Underestimating it increases
                memory use but does not affect accuracy.
            sum_exprs: Per-row SQL expressions for any ``sums`` that are not input columns.
            window_keys: The coarser grouping keys later passed to ``accumulate``, so it can avoid another
                shuffle. ``max_group_rows`` must also bound these coarser groups.
            deal_by: The subset of those keys used to shuffle the input rows. Omit a key that only distinguishes
                near-duplicate rows, since they compress well when colocated. Buckets and results are
                unaffected, and per-bucket states are still shuffled by the full set of keys.
        """
        totals = self._totals | {
            name: f"sum({expr})" for name, expr in (sum_exprs or {}).items()
        }
        if not self.values:
            return aggregate(df, group_keys, **totals)
        bucket_counts, num_steps = self._tree(max_group_rows)
        value_exprs = (f"coalesce(double({name}), {_MISSING})" for name in self.values)
        point = _point(
            (value, f"if(isnan({value}), 0D, {weight})") for value in value_exprs
        )
        salted_df = _repartition_with_salt(
            df,
            deal_by or window_keys or group_keys,
            f"xxhash64({row_key_sql})",
            bucket_counts[0],
        )
        states = self._gather(
            salted_df,
            [*group_keys, "_stripe"],
            f"collect_list(if({weight} > 0, {point}, NULL))",
            totals,
        )
        for num_buckets in bucket_counts[1:]:
            compressed_df = _repartition_with_salt(
                self._thinned(states, num_steps),
                window_keys or group_keys,
                "_stripe",
                num_buckets,
            )
            states = self.merge(compressed_df, [*group_keys, "_stripe"])
        return self._thinned(states, num_steps).drop("_stripe")

    def merge(self, states: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        """Merge each group's states losslessly. Expects a small number of states per group."""
        if not self.values:
            return aggregate(states, group_keys, **self._totals)
        return self._gather(
            states, group_keys, "flatten(collect_list(points))", self._totals
        )

    def accumulate(
        self, states: DataFrame, group_keys: Sequence[str], order_by: str
    ) -> DataFrame:
        """Cumulatively merge each group's states. Expects a small number of states per group.

        The ``following`` column holds the next state's ``order_by`` value.
        """
        window = f"PARTITION BY {', '.join(group_keys)} ORDER BY {order_by}"
        running_window = f"OVER ({window} ROWS UNBOUNDED PRECEDING)"
        running_exprs = {
            name: f"{total} {running_window}" for name, total in self._totals.items()
        }
        if self.values:
            running_exprs["points"] = f"flatten(collect_list(points) {running_window})"
        return states.selectExpr(
            *group_keys,
            order_by,
            f"lead({order_by}) OVER ({window}) AS following",
            *aliased(running_exprs),
        )

    def quantile(self, name: str, share: float = 0.5) -> str:
        """Return SQL for a weighted quantile of measure ``name`` in a state, or null if it has no values.

        The quantile is the smallest value whose cumulative weight reaches ``share`` of the total.
        """
        nth = self.values.index(name)
        initial_acc = struct_of(
            {
                "lacking": f"{share!r}D * {_total(f'points.weight{nth}')}",
                "value": "double(NULL)",
            }
        )
        next_acc = struct_of(
            {"lacking": "walk.lacking - pair.weight", "value": "pair.value"}
        )
        merge_lambda = f"(walk, pair) -> if(pair.weight > 0 AND (walk.lacking > 0 OR walk.value IS NULL), {next_acc}, walk)"
        weighted_quantile = (
            f"aggregate({_sorted_pairs_sql(nth)}, {initial_acc}, {merge_lambda}).value"
        )
        valid_values = f"array_remove(points.value{nth}, {_MISSING})"
        unweighted_quantile = f"get(sort_array({valid_values}), greatest(0, int(ceil({share!r}D * size({valid_values}))) - 1))"
        return f"if(array_max(points.weight{nth}) > 1, {weighted_quantile}, {unweighted_quantile})"

    @property
    def _totals(self) -> dict[str, str]:
        return {name: f"sum({name})" for name in self.sums}

    def _tree(self, max_group_rows: int) -> tuple[list[int], int]:
        """Return the bucket count per tree level and the number of weight steps needed to meet ``rank_error``."""
        depth = 4
        while True:
            num_steps = ceil(depth / (2 * self.rank_error))
            bucket_counts = [max(1, ceil(max_group_rows / self.stripe_rows))]
            while bucket_counts[-1] > 1:
                bucket_counts.append(
                    ceil(
                        bucket_counts[-1] / max(2, self.stripe_rows // (2 * num_steps))
                    )
                )
            if len(bucket_counts) <= depth:
                return bucket_counts, num_steps
            depth = len(bucket_counts)

    def _gather(
        self,
        df: DataFrame,
        group_keys: Sequence[str],
        points_sql: str,
        totals: Mapping[str, str],
    ) -> DataFrame:
        # collect_list makes Spark sort by the grouping keys, which is much faster with a selective leading key.
        keys = [F.expr(f"xxhash64({', '.join(group_keys)}) AS _hash"), *group_keys]
        return aggregate(df, keys, points=points_sql, **totals).drop("_hash")

    def _thinned(self, states: DataFrame, num_steps: int) -> DataFrame:
        measure_indices = range(len(self.values))
        compressed_arrays = f"transform(array({', '.join(map(_sorted_pairs_sql, measure_indices))}), pairs -> {_compress_pairs_sql('pairs', num_steps)})"
        pairs = (f"get(lists[{nth}], place)" for nth in measure_indices)
        point = _point(
            (f"coalesce({pair}.value, {_MISSING})", f"coalesce({pair}.weight, 0D)")
            for pair in pairs
        )
        compressed_points = let(
            f"transform(sequence(0, {num_steps - 1}), place -> {point})",
            lists=compressed_arrays,
        )
        return states.withColumn(
            "points",
            F.expr(f"if(size(points) > {2 * num_steps}, {compressed_points}, points)"),
        )


def _repartition_with_salt(
    df: DataFrame, group_keys: Sequence[str], salt_sql: str, num_buckets: int
) -> DataFrame:
    """Add the salt column ``_stripe`` and repartition. Pre-aggregating into arrays would only widen the rows."""
    salted_df = df.withColumn("_stripe", F.expr(f"pmod({salt_sql}, {num_buckets})"))
    return (
        salted_df.repartition(*group_keys, "_stripe")
        if num_buckets > 1
        else salted_df.repartition(*group_keys)
    )


def _point(pairs: Iterable[tuple[str, str]]) -> str:
    return struct_of(
        {
            f"{field}{nth}": sql
            for nth, pair in enumerate(pairs)
            for field, sql in zip(("value", "weight"), pair)
        }
    )


def _sorted_pairs_sql(nth: int) -> str:
    pair = struct_of({"value": f"point.value{nth}", "weight": f"point.weight{nth}"})
    return f"sort_array(transform(points, point -> {pair}))"


def _total(weights: str) -> str:
    return f"aggregate({weights}, 0D, (total, more) -> total + more)"


def _compress_pairs_sql(pairs: str, num_steps: int) -> str:
    """Return SQL that compresses sorted pairs to at most ``num_steps`` entries.

    The total weight is preserved, and every retained weight is at least 1.
    """
    steps_crossed = (
        "(rint((walk.below + pair.weight) / step) - rint(walk.below / step))"
    )
    reweighted_pair = struct_of(
        {"value": "pair.value", "weight": f"step * {steps_crossed}"}
    )
    initial_acc = struct_of(
        {"below": "0D", "kept": f"CAST(array() AS {_WEIGHTED_VALUES_TYPE})"}
    )
    retained_pairs = f"if({steps_crossed} > 0, array_append(walk.kept, {reweighted_pair}), walk.kept)"
    next_acc = struct_of({"below": "walk.below + pair.weight", "kept": retained_pairs})
    step_size = f"greatest(1D, {_total(f'{pairs}.weight')} / {num_steps})"
    return let(
        f"aggregate({pairs}, {initial_acc}, (walk, pair) -> {next_acc}).kept",
        step=step_size,
    )
