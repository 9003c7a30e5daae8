"""Categorical drift metrics from category counts, for any cardinality in either dataset.

Only the categories present in a group are evaluated. The contribution of absent categories is derived
from per-feature totals, which avoids cross joining groups with all training categories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tidemark.functions import sql
from tidemark.functions.severity import category_psi_sql


def measure_present_categories(
    counts: DataFrame, keys: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the contribution of present categories to each drift metric, per group and feature.

    ``counts`` has ``keys, feature, category, n`` and the training ``proportion``, which is null for new
    categories. Categories with the same count and proportion contribute equally, so each pair is stored once.
    ``passthrough_cols`` must have one value per group and feature, which is copied to the output.
    """

    def sum_cells_sql(term: str) -> str:
        return f"aggregate(cells, 0D, (so_far, c) -> so_far + coalesce({term}, 0))"

    group_cols = [*keys, "feature"]
    expected_count = "(c.proportion * n_counted)"
    psi_if_present = category_psi_sql("c.n / n_counted", "coalesce(c.proportion, 0)")
    passthrough_aggs = {name: f"max({name})" for name in passthrough_cols}
    cell_aggs = sql.to_aliased_columns(
        alike="count(*)", texts="count(category)", **passthrough_aggs
    )
    cells = counts.groupBy(*group_cols, "n", "proportion").agg(*cell_aggs)
    group_aggs = sql.to_aliased_columns(
        **passthrough_aggs,
        n_counted="sum(n * alike)",
        n_texts="sum(texts)",
        n_new="sum(if(proportion IS NULL, alike, 0))",
        n_common="sum(if(proportion IS NULL, 0, alike))",
        cells="sort_array(collect_list(struct(n, proportion, alike, texts)))",
    )
    metric_cols = sql.columns(
        max_shift="array_max(transform(cells, c -> abs(c.n / n_counted - c.proportion)))",
        psi_gained=sum_cells_sql(
            f"c.texts * ({psi_if_present} - coalesce({category_psi_sql('0', 'c.proportion')}, 0))"
        ),
        common_share=sum_cells_sql("c.alike * c.proportion"),
        common_chi2=sum_cells_sql(
            f"c.alike * try_divide(pow(c.n - {expected_count}, 2), {expected_count})"
        ),
    )
    return (
        cells.groupBy(*group_cols)
        .agg(*group_aggs)
        .withColumns(metric_cols)
        .drop("cells")
    )


def add_absent_categories(measured: DataFrame, shares: DataFrame) -> DataFrame:
    """Add the contribution of each group's absent categories to the output of :func:`measure_present_categories`.

    ``shares`` has ``feature, proportion``, and ``measured`` must include ``kind`` and ``status``. Null
    metrics indicate an empty group. Only categorical rows whose status is not MISSING get results.
    """
    feature_totals = shares.groupBy("feature").agg(
        *sql.to_aliased_columns(
            n_categories="count(*)",
            whole_share="sum(proportion)",
            psi_if_all_absent=f"sum({category_psi_sql('0', 'proportion')})",
        )
    )
    absent_share = "if(n_common < n_categories, whole_share - common_share, 0)"
    metric_exprs = {
        "n_new": "coalesce(n_new, 0)",
        "has_new": "coalesce(n_new, 0) > 0",
        "n_missing": "coalesce(n_categories, 0) - coalesce(n_common, 0)",
        "max_shift": "coalesce(max_shift, 0)",
        "psi": "coalesce(psi_if_all_absent, 0) + coalesce(psi_gained, 0)",
        "chi2_statistic": f"if(n_new = 0, common_chi2 + n_counted * {absent_share}, NULL)",
        "degrees_of_freedom": "if(n_new > 0, NULL, int(n_categories - 1))",
    }
    is_applicable = "kind = 'categorical' AND status != 'MISSING'"
    return (
        measured.join(broadcast(feature_totals), "feature", "left")
        .withColumns(
            sql.columns(
                **{
                    name: f"if({is_applicable}, {expr}, NULL)"
                    for name, expr in metric_exprs.items()
                }
            )
        )
        .drop(
            "n_counted",
            "n_texts",
            "n_common",
            "common_share",
            "psi_gained",
            "common_chi2",
        )
        .drop("whole_share", "psi_if_all_absent")
    )
