"""Estimate the separate effects of two crossed factors on a measurement."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderloom.functions.sql_text import aggregate, literal
from orderloom.operators.joins import lookup_join
from orderloom.session import materialize_with_metrics

TOLERANCE = 1e-10
MAX_ITERATIONS = 1000


def fit_crossed_effects(
    df: DataFrame,
    subject_column: str,
    setting_column: str,
    value_column: str,
    shrinkage: float,
) -> DataFrame:
    """Return each subject's row count (``rows``), ``mean`` value and mean ``adjusted`` for setting effects.

    Fits value = overall mean + subject effect + setting effect by ridge regression, with an L2
    penalty of ``shrinkage`` on every effect. A null setting is treated as its own factor level.

    Rows are aggregated once into (subject, setting) cells. Subject effects have a closed form given
    the setting effects, which leaves a linear system in the settings alone. It is solved by conjugate
    gradients with all vectors held as DataFrames, so neither factor has to fit on one machine.
    """
    observations = df.select(subject_column, setting_column, value_column).toDF(
        "subject", "setting", "value"
    )
    cells, metrics = materialize_with_metrics(
        aggregate(
            observations,
            ["subject", "setting"],
            size="count(*)",
            total="sum(double(value))",
        ),
        mean="coalesce(sum(total) / sum(size), 0)",
    )
    overall_mean = literal(metrics["mean"])
    cells = cells.selectExpr("*", f"total - size * {overall_mean} AS surplus")
    subject_stats = aggregate(
        lookup_join(
            cells, _solve_setting_effects(cells, shrinkage), "setting", match_nulls=True
        ),
        ["subject"],
        rows="sum(size)",
        mean="sum(total) / sum(size)",
        adjusted=f"{overall_mean} + sum(surplus - size * effect) / (sum(size) + {literal(shrinkage)})",
    )
    return subject_stats.withColumnRenamed("subject", subject_column)


def _remove_subject_effects(
    cells: DataFrame, amount_expr: str, shrinkage: float
) -> DataFrame:
    """Add each cell's ``share`` of its subject's weight, and ``net``, its amount less the subject effect."""
    subject_totals = aggregate(
        cells,
        ["subject"],
        taken=f"sum({amount_expr})",
        weight=f"sum(size) + {literal(shrinkage)}",
    )
    return lookup_join(cells, subject_totals, "subject").selectExpr(
        "*", "size / weight AS share", f"{amount_expr} - size / weight * taken AS net"
    )


def _solve_setting_effects(cells: DataFrame, shrinkage: float) -> DataFrame:
    """Solve for setting effects by conjugate gradients; ``scale`` is the diagonal (Jacobi) preconditioner."""
    state = aggregate(
        _remove_subject_effects(cells, "surplus", shrinkage),
        ["setting"],
        residual="sum(net)",
        scale=f"sum(size * (1 - share)) + {literal(shrinkage)}",
    ).selectExpr("*", "0D AS effect", "residual / scale AS direction")
    for _ in range(MAX_ITERATIONS):
        matvec_terms = _remove_subject_effects(
            lookup_join(cells, state, "setting", match_nulls=True),
            "size * direction",
            shrinkage,
        )
        # Compute all inner products for this step and the next search direction in a single pass.
        state, metrics = materialize_with_metrics(
            aggregate(
                matvec_terms,
                state.columns,
                image=f"sum(net) + {literal(shrinkage)} * direction",
            ),
            error="coalesce(max(abs(residual / scale)), 0)",
            norm="sum(residual * residual / scale)",
            curvature="sum(direction * image)",
            overlap="sum(residual * image / scale)",
            image_norm="sum(image * image / scale)",
        )
        if metrics["error"] <= TOLERANCE:
            return state.select("setting", "effect")
        alpha = metrics["norm"] / metrics["curvature"]
        beta = max(
            0.0,
            1
            - (2 * alpha * metrics["overlap"] - alpha**2 * metrics["image_norm"])
            / metrics["norm"],
        )
        next_residual = f"residual - {literal(alpha)} * image"
        state = state.selectExpr(
            "setting",
            "scale",
            f"effect + {literal(alpha)} * direction AS effect",
            f"{next_residual} AS residual",
            f"({next_residual}) / scale + {literal(beta)} * direction AS direction",
        )
    raise ArithmeticError(f"The effects did not settle in {MAX_ITERATIONS} steps.")
