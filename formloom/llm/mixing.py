"""Mix sources to target weights using balanced sampling.

Each document in a source should be sampled ``target / source_size`` times on average. Rounding that rate with
independent Bernoulli trials would miss the target by a few long documents. The cube method (Deville and Tillé, 2004)
instead runs a random walk on the fractional parts, preserving the source's expected word and document counts, until all
but a few are integers. This flight phase runs in blocks of bounded size, and unresolved documents are pooled for the
next pass, so no task has to hold all of a large source. The landing phase then picks the best-fitting rounding for the
last few documents of each source.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    least,
    lit,
    pmod,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from formloom.llm import columns
from formloom.llm.batches import ship_package
from formloom.llm.ranks import with_row_numbers
from formloom.operators import sizes, skew
from formloom.operators.joins import equi_join, lookup_join
from formloom.operators.ordered import number_rows, scan_in_order
from formloom.operators.rows import union_by_name
from formloom.storage import materialize, materialize_with_metric

BLOCK_DOCS = 256
LANDING_DOCS = 12

_KEY_COLUMNS = ("doc_id", "source", "text_hash")
_NUM_CONSTRAINTS = 2
_TOLERANCE = 1e-9
# Landing phase penalty for being off by one document, as a fraction of the average document's word count.
_DOCUMENT_COST = 0.05
_IS_FRACTIONAL = "copies != rint(copies)"


@columns.isolate_input_columns("doc_id", "source", "text")
def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Build a sampling plan with one row per document.

    The columns are ``doc_id``, ``source``, ``text_hash``, ``size``, ``source_size``, ``target`` and ``copies``.
    Sizes are word counts, and a null text has no words. Targets come from ``compute_source_targets``. ``copies`` is the
    source's sampling rate rounded up or down, and is deterministic for the same rows and arguments. Duplicate rows
    (same id, source and text) are rounded individually, so the target is met regardless of how many there are.
    """
    if block_docs < 4 * _NUM_CONSTRAINTS:
        raise ValueError("blocks this small would never shrink")
    size = F.size(columns.split_words()).cast("long").alias("size")
    doc_sizes_df = with_row_numbers(
        docs.select("doc_id", "source", _text_hash(), size), "sizes"
    )
    totals_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("units")
    )
    targets_df = compute_source_targets(totals_df, weights, scale, max_repeats)
    units_df = number_rows(doc_sizes_df, "repeat_no", ["row_no"], _KEY_COLUMNS)
    expected_df = lookup_join(
        units_df, targets_df, ["source"], spread_by=["row_no"], nulls_match=True
    ).withColumns(
        {
            "copies": expr("coalesce(try_divide(target, source_size), 0D)"),
            "draw": xxhash64(
                lit(seed), "doc_id", "text_hash", expr("nullif(repeat_no, 1)")
            ),
            "blocks": ceil(col("units") / block_docs),
        }
    )
    rounded_df = _round_balanced(
        expected_df.drop("row_no", "repeat_no", "units"), block_docs
    )
    return rounded_df.select(
        *_KEY_COLUMNS, "size", "source_size", "target", col("copies").cast("int")
    )


@columns.isolate_input_columns("doc_id", "source", "text")
def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, as many times as the plan from ``plan_mix`` specifies.

    Duplicate rows (same id, source and text) split their planned copies evenly. A source whose documents all have the
    same copy count is replicated without a shuffle. The remaining texts are shuffled once, and are materialized first
    only if a key has too many duplicates for one task.
    """
    rates_df = plan.groupBy("source").agg(
        F.min("copies").alias("rate"), F.max("copies").alias("most")
    )
    uniform_rates_df, n_uniform = materialize_with_metric(
        rates_df.filter("rate = most").drop("most"), "whole-rates", count("*")
    )
    if not n_uniform or not sizes.fits_broadcast(uniform_rates_df):
        return _join_plan(docs, plan)

    def join_rates(df: DataFrame, how: str) -> DataFrame:
        return equi_join(
            df, broadcast(uniform_rates_df), ["source"], how, nulls_match=True
        )

    repeated_df = join_rates(docs, "inner").withColumn(
        "copy", expr("explode(array_repeat(true, rate))")
    )
    return repeated_df.select(*docs.columns).unionByName(
        _join_plan(join_rates(docs, "anti"), join_rates(plan, "anti"))
    )


def _join_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    keyed_docs_df = _with_key(docs.select("*", _text_hash())).drop("text_hash")
    keyed_plan_df = _with_key(plan).select("key", "copies")
    copy_counts_df = (
        keyed_plan_df.groupBy("key")
        .agg(count("*").alias("rows"), F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    if skew.salts_per_key(keyed_plan_df, ["key"]) is None:
        repeat_no = row_number().over(Window.partitionBy("key").orderBy("key"))
        joined_df = keyed_docs_df.withColumn("repeat_no", repeat_no).join(
            copy_counts_df, "key"
        )
    else:
        materialized_df = with_row_numbers(keyed_docs_df, "repeated-rows")
        joined_df = scan_in_order(
            materialized_df,
            ["row_no"],
            ["key"],
            number_into="repeat_no",
            inner_join=copy_counts_df,
        )
    copies = expr(
        "explode(array_repeat(true, int((copies + rows - repeat_no) DIV rows)))"
    )
    return joined_df.withColumn("copy", copies).select(*docs.columns)


def compute_source_targets(
    sources_df: DataFrame, weights: DataFrame, scale: float, max_repeats: int
) -> DataFrame:
    """Add a ``target`` column to a DataFrame of ``source`` and ``source_size``.

    A budget of ``scale`` times the total size is allocated in proportion to ``weight``. Each target is capped at
    ``max_repeats`` times its source's size, and the excess is redistributed while any source has capacity left. A null
    source uses the weight given for null. A source without a positive weight gets a target of 0, and multiple weights
    for one source are summed.
    """
    weights_df = columns.select_case_sensitive(weights, "source", "weight").filter(
        "weight > 0"
    )
    weights_df = weights_df.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted_df = equi_join(
        sources_df, weights_df, ["source"], "left", nulls_match=True
    ).fillna({"weight": 0.0})
    weighted_df = materialize(
        weighted_df.withColumn("cap", col("source_size") * float(max_repeats)),
        "sources",
    )

    # Water-filling: raise the level (words per unit of weight) until no additional source reaches its cap.
    level = 0.0
    while True:
        is_capped = col("weight") * level >= col("cap")
        remaining_budget = F.sum("source_size") * float(scale) - F.sum(
            when(is_capped, col("cap")).otherwise(0.0)
        )
        next_level = weighted_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level * (1 + _TOLERANCE):
            return weighted_df.select(
                *sources_df.columns, least("cap", col("weight") * level).alias("target")
            )
        level = next_level


def _text_hash() -> Column:
    return xxhash64(columns.text()).alias("text_hash")


def _with_key(df: DataFrame) -> DataFrame:
    """Add a struct join ``key``, which also matches on null fields.

    The key is cast to a nullable type because a nullability mismatch between join sides would cause an extra shuffle.
    """
    key = struct(*_KEY_COLUMNS)
    return df.withColumn(
        "key", key.cast(df.select(key).schema[0].dataType.toNullable())
    )


def _round_balanced(units_df: DataFrame, block_docs: int) -> DataFrame:
    """Round ``copies`` to integers using the cube method.

    Each pass leaves at most two fractional documents per block, so the next pass needs far fewer blocks.
    """
    ship_package(units_df.sparkSession)
    rounded_dfs = [units_df.filter(f"NOT {_IS_FRACTIONAL}")]
    n_fractional = None
    while n_fractional != 0:
        blocks = units_df.filter(_IS_FRACTIONAL).groupBy(
            "source", pmod("draw", "blocks").alias("block")
        )
        partly_rounded_df = blocks.applyInArrow(_round_block, units_df.schema)
        pooled_df = partly_rounded_df.withColumn(
            "blocks", ceil(col("blocks") * _NUM_CONSTRAINTS / block_docs)
        )
        units_df, n_fractional = materialize_with_metric(
            pooled_df, "flight", expr(f"count_if({_IS_FRACTIONAL})")
        )
        rounded_dfs.append(units_df.filter(f"NOT {_IS_FRACTIONAL}"))
    return union_by_name(rounded_dfs)


def _round_block(block: pa.Table) -> pa.Table:
    block = block.sort_by([("size", "descending"), ("draw", "ascending")])
    word_counts = block["size"].to_numpy().astype(float)
    copies = block["copies"].to_numpy()
    probs = copies % 1
    n_blocks = block["blocks"][0].as_py()
    rng = np.random.default_rng(
        [n_blocks, *block["draw"].to_numpy().view(np.uint64).tolist()]
    )
    _run_flight_phase(
        probs,
        word_counts,
        rng,
        until=LANDING_DOCS if n_blocks == 1 else _NUM_CONSTRAINTS,
    )
    if n_blocks == 1:
        _run_landing_phase(probs, word_counts)
    return block.set_column(
        block.schema.get_field_index("copies"),
        block.field("copies"),
        [copies // 1 + probs],
    )


def _run_flight_phase(
    probs: np.ndarray, word_counts: np.ndarray, rng: np.random.Generator, until: int
) -> None:
    """Round the inclusion probabilities ``probs`` to 0 or 1 in place, until at most ``until`` remain fractional.

    Preserves the expected value of each probability and both the word and document totals. Each step targets the first
    fractional document, which is the longest, so that short documents are left for the landing phase.
    """
    while len(fractional_idx := np.flatnonzero(probs % 1)) > until:
        fractional_probs = probs[fractional_idx]
        direction = _null_space_direction(word_counts[fractional_idx])
        with np.errstate(divide="ignore"):
            step_to_one, step_to_zero = (
                1 - fractional_probs
            ) / direction, -fractional_probs / direction
        max_step = np.maximum(step_to_one, step_to_zero).min()
        min_step = np.minimum(step_to_one, step_to_zero).max()
        fractional_probs += direction * (
            max_step if rng.random() * (max_step - min_step) < -min_step else min_step
        )
        probs[fractional_idx] = np.where(
            np.abs(fractional_probs - fractional_probs.round()) < _TOLERANCE,
            fractional_probs.round(),
            fractional_probs,
        )


def _null_space_direction(word_counts: np.ndarray) -> np.ndarray:
    """Return the first nonzero projection of a coordinate axis onto the null space of the two constraints."""
    basis = [np.full(len(word_counts), 1 / np.sqrt(len(word_counts)))]
    residual = word_counts - (word_counts @ basis[0]) * basis[0]
    if residual @ residual > _TOLERANCE**2 * (word_counts @ word_counts):
        basis.append(residual / np.sqrt(residual @ residual))
    axis = np.argmax(sum(vector**2 for vector in basis) < 1 - _TOLERANCE)
    direction = -sum(vector * vector[axis] for vector in basis)
    direction[axis] += 1
    return direction


def _run_landing_phase(probs: np.ndarray, word_counts: np.ndarray) -> None:
    """Round the remaining fractional ``probs`` in place by exhaustive search.

    Picks the rounding closest to the word and document totals, weighting the word total more heavily.
    """
    fractional_idx = np.flatnonzero(probs % 1)
    roundings = (
        np.arange(1 << len(fractional_idx))[:, None] >> np.arange(len(fractional_idx))
        & 1
    )
    errors = roundings - probs[fractional_idx]
    words_per_document = max(word_counts[fractional_idx].sum(), 1) / max(
        len(fractional_idx), 1
    )
    costs = np.abs(
        errors @ word_counts[fractional_idx]
    ) + _DOCUMENT_COST * words_per_document * np.abs(errors.sum(axis=1))
    probs[fractional_idx] = roundings[costs.round(6).argmin()]
