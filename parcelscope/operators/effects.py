"""Ridge regression on two crossed categorical variables, either of which may be high-cardinality.

The context effects are eliminated algebraically (Schur complement). This leaves one symmetric
system in the subject effects, solved by flexible conjugate gradients. Closely related subjects are
partitioned into blocks, and a block Jacobi preconditioner solves each block exactly in its own
task, so only the weak coupling between blocks requires distributed iterations.

Each iteration is one write and one aggregation. Blocks exchange only their `pull`: the projection
of their preconditioned residual onto shared contexts. That is one row per block and context, so
the loop has no hot keys.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from parcelscope.operators.joins import lookup
from parcelscope.workspace import materialize, scratch

BLOCK_CELLS = 2_000_000
MIN_BLOCKS = 4
_MAX_PASSES = 1_000
_MAX_BLOCK_STEPS = 2_000
# Per-subject solver vectors. `step` is the preconditioned residual, `image` is the matrix times
# `direction`, and `own_image` is the subject's diagonal block times `step`.
_VECTOR_COLUMNS = ("effect", "residual", "direction", "image", "step", "own_image")


def fit_adjusted_effects(
    cells: DataFrame,
    penalty: float,
    tolerance: float = 1e-10,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Estimate the `effect` of each `subject`, adjusted for the contexts it was observed in.

    Each observation is modelled as a subject effect plus a context effect. The fit minimises the
    squared error plus `penalty` times the sum of all squared effects.

    Args:
        cells: Observation count `n` and sum `total` per integer `subject` and `context`.
            It is scanned several times, so it should be cheap to read.
        tolerance: A guaranteed bound on the error of every effect. The system is diagonally
            dominant by a margin of `penalty`, so the bound follows from the residual.
        block_cells: Approximate maximum cells per block. At least `MIN_BLOCKS` blocks are used.
    """
    if penalty <= 0:
        raise ValueError("Without a positive penalty the effects are not unique")
    blocks = max(MIN_BLOCKS, math.ceil(cells.count() / block_cells))
    contexts = cells.groupBy("context").agg(
        (F.sum("n") + float(penalty)).alias("weight"),
        F.sum("total").alias("context_total"),
    )
    with scratch(cells.sparkSession) as materialize_temp:
        cells = materialize_temp(
            lookup(cells, contexts, ["context"], spread_by="subject")
        )
        state = materialize_temp(_build_initial_state(cells, blocks))
        cells = lookup(
            cells, state.select("subject", "block"), ["subject"], spread_by="context"
        )
        cells = materialize_temp(
            cells.select("block", "subject", "context", "n", "weight")
        )
        beta = alpha = 0.0
        for _ in range(_MAX_PASSES):
            rows = _with_cross_block_terms(state).unionByName(
                cells, allowMissingColumns=True
            )
            advance = partial(_advance_block, penalty, beta, alpha)
            by_block = rows.repartitionById(blocks, "block").groupBy("block")
            state = materialize_temp(
                by_block.applyInArrow(lambda block: advance(block), state.schema)
            )
            dots = _dots(state)
            if (dots.worst or 0) <= tolerance * penalty:
                return materialize(state.select("subject", "effect").dropna())
            beta = (
                -dots.step_image / dots.direction_image if dots.direction_image else 0.0
            )
            curvature = dots.step_own_image - dots.coupling + beta * dots.step_image
            alpha = (dots.step_residual + beta * dots.direction_residual) / curvature
    raise RuntimeError(f"The effects did not converge in {_MAX_PASSES} passes")


def _build_initial_state(cells: DataFrame, blocks: int) -> DataFrame:
    """Initialise effects to zero and range-partition subjects into blocks by their main context.

    The state has one row of solver vectors per subject. Later iterations add one `pull` row per
    block and context.
    """
    explained = F.col("n") / F.col("weight") * F.col("context_total")
    subjects = cells.groupBy("subject").agg(
        F.sum(F.col("total") - explained).alias("residual"),
        # Break ties deterministically, or a retried task could assign a subject to a second block.
        F.max(F.struct("n", "context"))["context"].alias("main_context"),
    )
    return subjects.repartitionByRange(blocks, "main_context", "subject").select(
        F.spark_partition_id().alias("block"),
        "subject",
        "residual",
        *(F.lit(0.0).alias(name) for name in _VECTOR_COLUMNS if name != "residual"),
        F.lit(None).cast(cells.schema["context"].dataType).alias("context"),
        F.lit(None).cast("double").alias("pull"),
    )


def _with_cross_block_terms(state: DataFrame) -> DataFrame:
    """Replace each block's `pull` on a context with the sum over all other blocks."""
    cross_block_pull = F.sum("pull").over(Window.partitionBy("context")) - F.col("pull")
    pulls = (
        state.filter(F.isnull("subject"))
        .withColumn("pull", cross_block_pull)
        .filter("pull != 0")
    )
    return state.filter(F.isnotnull("subject")).unionByName(pulls)


def _dots(state: DataFrame) -> Row:
    """Compute the maximum absolute residual and the dot products needed for the next update."""
    pairs = [("step", "image"), ("step", "own_image"), ("step", "residual")]
    pairs += [("direction", "image"), ("direction", "residual")]
    products = {f"{a}_{b}": F.sum(F.col(a) * F.col(b)) for a, b in pairs}
    products["coupling"] = F.sum("pull") ** 2 - F.sum(F.col("pull") ** 2)
    partials = state.groupBy("context").agg(
        F.max(F.abs("residual")).alias("worst"),
        *(expr.alias(name) for name, expr in products.items()),
    )
    return partials.agg(
        F.max("worst").alias("worst"), *(F.sum(name).alias(name) for name in products)
    ).first()


def _advance_block(
    penalty: float, turn: float, length: float, rows: pa.Table
) -> pa.Table:
    """Apply one conjugate gradient update to a block and precondition its new residual.

    `turn` and `length` are the beta and alpha coefficients from the previous iteration.
    """
    cells, pulls = (rows.filter(pc.is_valid(rows[name])) for name in ("n", "pull"))
    subjects = rows.filter(pc.is_valid(rows["effect"])).sort_by("subject")
    matrix = _BlockMatrix(cells, subjects["subject"].to_numpy(), penalty)
    effect, residual, direction, image, step, own_image = (
        subjects[name].to_numpy() for name in _VECTOR_COLUMNS
    )

    direction = step + turn * direction
    image = own_image - matrix.felt(pulls) + turn * image
    effect = effect + length * direction
    residual = residual - length * image
    step = matrix.solve(residual)
    vectors = dict(
        zip(
            _VECTOR_COLUMNS,
            (effect, residual, direction, image, step, matrix.times(step)),
        )
    )
    tables = (
        pa.table({"subject": subjects["subject"], **vectors}),
        pa.table({"context": matrix.contexts, "pull": matrix.pulls(step)}),
    )
    state = pa.concat_tables(tables, promote_options="default")
    return state.append_column("block", pa.repeat(rows["block"][0], len(state)))


class _BlockMatrix:
    """One diagonal block of the system matrix: a diagonal minus the coupling through contexts."""

    def __init__(self, cells: pa.Table, subjects: np.ndarray, penalty: float) -> None:
        contexts = cells["context"].combine_chunks().dictionary_encode()
        self.contexts = contexts.dictionary
        self._context = contexts.indices.to_numpy()
        self._subject = np.searchsorted(subjects, cells["subject"].to_numpy())
        self._strength = cells["n"].to_numpy() / np.sqrt(cells["weight"].to_numpy())
        self._own = penalty + np.bincount(self._subject, cells["n"].to_numpy())

    def pulls(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self._context, self._strength * vector[self._subject])

    def felt(self, cross_block_pulls: pa.Table) -> np.ndarray:
        """Return the cross-block term to subtract from each subject's matrix-vector product."""
        pulls = np.zeros(len(self.contexts))
        pulls[pc.index_in(cross_block_pulls["context"], self.contexts).to_numpy()] = (
            cross_block_pulls["pull"]
        )
        return self._gathered(pulls)

    def times(self, vector: np.ndarray) -> np.ndarray:
        return self._own * vector - self._gathered(self.pulls(vector))

    def solve(self, residual: np.ndarray) -> np.ndarray:
        """Solve this block's system using Jacobi-preconditioned conjugate gradients."""
        diagonal = self._own - np.bincount(self._subject, self._strength**2)
        solution = np.zeros_like(residual)
        direction = residual / diagonal
        norm_sq = residual @ direction
        threshold = norm_sq * 1e-28
        for _ in range(_MAX_BLOCK_STEPS):
            if norm_sq <= threshold:
                break
            image = self.times(direction)
            alpha = norm_sq / (direction @ image)
            solution = solution + alpha * direction
            residual = residual - alpha * image
            prev_norm_sq = norm_sq
            norm_sq = residual @ (residual / diagonal)
            direction = residual / diagonal + norm_sq / prev_norm_sq * direction
        return solution

    def _gathered(self, pulls: np.ndarray) -> np.ndarray:
        return np.bincount(self._subject, self._strength * pulls[self._context])
