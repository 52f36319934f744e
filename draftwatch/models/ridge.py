"""Ridge regression on categorical factors, with one additive effect per factor level.

Spark ML's linear models hold all coefficients in one vector on a single node, but the cardinality
of factors such as designer and project grows with the vault. This module keeps the coefficients in
a DataFrame and solves the normal equations with the preconditioned conjugate gradient method, using
a join and an aggregation in each iteration.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    ifnull,
    inline,
    lit,
    octet_length,
    struct,
    var_pop,
)

from draftwatch.session import materialize

# Broadcast a factor's levels up to this estimated size; larger factors use a shuffle join.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
ROW_OVERHEAD_BYTES = 64
MAX_ITERATIONS = 500


def fit_effects(
    observations: DataFrame,
    factors: Sequence[str],
    penalty: float,
    tolerance: float = 0.001,
) -> DataFrame:
    """Fit the model and return ``observations`` and ``effect`` per ``factor`` and ``member``.

    ``member`` is the factor level as a string. The loss is the sum of squared errors on the centred
    ``target`` column plus ``penalty`` times the sum of squared effects. Iteration stops once the
    loss is within a relative ``tolerance`` of its minimum: the squared residual norm of the normal
    equations, divided by the penalty, is an upper bound on the optimality gap.
    """
    group_stats = materialize(
        observations.groupBy(
            *(col(name).cast("string").alias(name) for name in factors)
        ).agg(
            count("*").alias("size"),
            avg("target").alias("mean"),
            var_pop("target").alias("variance"),
        )
    )
    group_size = col("size")
    global_mean = group_stats.agg(
        F.sum(group_size * col("mean")) / F.sum(group_size)
    ).first()[0]
    centred_mean = col("mean") - lit(global_mean)
    loss = group_stats.agg(
        F.sum(group_size * (col("variance") + centred_mean**2))
    ).first()[0]
    preconditioner = col("observations") + penalty
    levels = materialize(
        group_stats.select(_explode_factor_members(factors), "size", "mean")
        .groupBy("factor", "member")
        .agg(
            F.sum(group_size).alias("observations"),
            F.sum(group_size * centred_mean).alias("residual"),
        )
        .withColumns(
            {"effect": lit(0.0), "direction": col("residual") / preconditioner}
        )
    )

    broadcast_factors = _find_broadcastable_factors(levels, factors)
    for _ in range(MAX_ITERATIONS):
        levels = materialize(
            _with_response(levels, group_stats, factors, penalty, broadcast_factors)
        )
        dot_products = _step_sums(levels, preconditioner)
        if not dot_products.stiffness:
            break
        step = dot_products.scaled[0] / dot_products.stiffness
        loss -= step * dot_products.scaled[0]
        residual = col("residual") - step * col("response")
        beta = (
            _squared_residual_after_step(dot_products.scaled, step)
            / dot_products.scaled[0]
        )
        levels = levels.select(
            "factor",
            "member",
            "observations",
            residual.alias("residual"),
            (col("effect") + step * col("direction")).alias("effect"),
            (residual / preconditioner + beta * col("direction")).alias("direction"),
        )
        gap_bound = _squared_residual_after_step(dot_products.plain, step) / penalty
        if gap_bound <= tolerance * (loss - gap_bound):
            break
    else:
        raise ArithmeticError(
            f"the effects did not settle within {MAX_ITERATIONS} steps"
        )
    return levels.select("factor", "member", "observations", "effect")


def _explode_factor_members(factors: Sequence[str]) -> Column:
    pairs = (
        struct(lit(name).alias("factor"), col(name).alias("member")) for name in factors
    )
    return inline(array(*pairs))


def _find_broadcastable_factors(levels: DataFrame, factors: Sequence[str]) -> set[str]:
    """Return factors small enough to broadcast, avoiding shuffle skew on low-cardinality keys."""
    estimated_bytes = F.sum(ifnull(octet_length("member"), lit(0)) + ROW_OVERHEAD_BYTES)
    factor_sizes = levels.groupBy("factor").agg(estimated_bytes).take(len(factors))
    return {
        factor
        for factor, estimated_bytes in factor_sizes
        if estimated_bytes <= MAX_BROADCAST_BYTES
    }


def _with_response(
    levels: DataFrame,
    group_stats: DataFrame,
    factors: Sequence[str],
    penalty: float,
    broadcast_factors: set[str],
) -> DataFrame:
    """Add ``response``, the matrix-vector product ``(X.T @ X + penalty * I) @ direction``."""
    for factor in factors:
        directions = levels.filter(col("factor") == factor).select(
            col("member").alias(f"{factor}_member"),
            col("direction").alias(f"{factor}_direction"),
        )
        join_condition = col(factor).eqNullSafe(col(f"{factor}_member"))
        group_stats = group_stats.join(
            broadcast(directions) if factor in broadcast_factors else directions,
            join_condition,
        )
    weighted_direction = col("size") * reduce(
        add, (col(f"{factor}_direction") for factor in factors)
    )
    partial_products = group_stats.select(
        _explode_factor_members(factors), weighted_direction.alias("response")
    )
    value_cols = ["observations", "residual", "effect", "direction", "response"]
    return (
        levels.withColumn("response", penalty * col("direction"))
        .unionByName(partial_products, allowMissingColumns=True)
        .groupBy("factor", "member")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
    )


def _step_sums(levels: DataFrame, preconditioner: Column) -> Row:
    """Compute all dot products for one conjugate gradient iteration in a single pass."""
    residual = col("residual")
    matvec = col("response")
    products = (residual * residual, residual * matvec, matvec * matvec)
    return levels.agg(
        F.sum(col("direction") * matvec).alias("stiffness"),
        array(*(F.sum(product) for product in products)).alias("plain"),
        array(*(F.sum(product / preconditioner) for product in products)).alias(
            "scaled"
        ),
    ).first()


def _squared_residual_after_step(dot_products: Sequence[float], step: float) -> float:
    """Return the squared norm of ``residual - step * response`` from precomputed dot products."""
    return dot_products[0] - 2 * step * dot_products[1] + step**2 * dot_products[2]
