"""Evaluate all saved dashboard filters in one batch, without cross joining filters and offers.

A filter restricts any subset of brand, model and body, giving eight patterns. Offers are aggregated
into a cube with one cell per pattern and combination of restricted values. Each filter joins only
its own pattern's cells, keyed on its most granular value list. An unrestricted filter joins one row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.relational import skew_aware_join, min_row_per_key
from forecourt.schemas import SEGMENT
from forecourt.session import materialize

# Per segment column: the filter column listing its allowed values, and its bit in the pattern mask.
_FILTER_LIST_COLUMNS = {"brand": "brands", "model": "models", "body_id": "body_ids"}
_PATTERN_BITS = {"brand": 1, "model": 2, "body_id": 4}

_CELL_KEYS = ("pattern", *SEGMENT)


def _expand_filter_patterns(df: DataFrame) -> DataFrame:
    """Emit each row once per pattern, with null in the columns that the pattern does not restrict."""
    pattern = F.col("pattern")
    return df.withColumn("pattern", F.explode(F.lit(list(range(8))))).withColumns(
        {
            name: F.when(pattern.bitwiseAND(bit) != 0, F.col(name))
            for name, bit in _PATTERN_BITS.items()
        }
    )


def _join_filters_to_cells(filters: DataFrame, cells: DataFrame, how: str) -> DataFrame:
    is_restricted = {
        name: F.coalesce(F.size(_FILTER_LIST_COLUMNS[name]) > 0, F.lit(False))
        for name in SEGMENT
    }
    cols_fine_to_coarse = SEGMENT[::-1]
    join_values = F.coalesce(
        *[
            F.when(is_restricted[name], F.col(_FILTER_LIST_COLUMNS[name]))
            for name in cols_fine_to_coarse
        ],
        F.lit([""])
    )
    exploded_filters = filters.select(
        "*",
        sum(
            is_restricted[name].cast("int") * bit for name, bit in _PATTERN_BITS.items()
        ).alias("restricted"),
        F.explode(F.array_distinct(join_values)).alias("wanted"),
    )
    conditions = [
        F.col("restricted") == F.col("pattern"),
        F.col("wanted") == F.coalesce(*cols_fine_to_coarse, F.lit("")),
        *[
            ~is_restricted[name]
            | F.array_contains(_FILTER_LIST_COLUMNS[name], F.col(name))
            for name in SEGMENT[:2]
        ],
    ]
    # Spark's size estimates ignore the explode fan-out, so force a sort-merge join over a broadcast.
    return exploded_filters.join(cells.hint("merge"), conditions, how)


def saved_filter_totals(filters: DataFrame, current_offers: DataFrame) -> DataFrame:
    """Compute the offer count, segment count and price statistics for each saved filter."""
    rollup_aggs = [
        F.sum("offers").alias("offers"),
        F.sum("segments").alias("segments"),
        F.min("min_price").alias("min_price"),
        F.sum("price_sum").alias("price_sum"),
        F.max("max_price").alias("max_price"),
    ]
    segment_totals = current_offers.groupBy(*SEGMENT).agg(
        F.count("*").alias("offers"),
        F.lit(1).alias("segments"),
        F.min("offer_price").alias("min_price"),
        F.sum(F.col("offer_price").cast("double")).alias("price_sum"),
        F.max("offer_price").alias("max_price"),
    )
    cells = (
        _expand_filter_patterns(segment_totals).groupBy(*_CELL_KEYS).agg(*rollup_aggs)
    )
    filter_totals = (
        _join_filters_to_cells(filters, cells, "left")
        .groupBy("filter_id")
        .agg(*rollup_aggs)
    )
    return filter_totals.select(
        "filter_id",
        F.coalesce("offers", F.lit(0)).alias("offers"),
        F.coalesce("segments", F.lit(0)).alias("segments"),
        "min_price",
        (F.col("price_sum") / F.col("offers")).alias("mean_price"),
        "max_price",
    )


def _min_drop_threshold() -> Column:
    """Round a filter's threshold up to a multiple of 0.01, the precision of price drops."""
    clamped = F.least(F.greatest("min_drop_percent", F.lit(0.0)), F.lit(101.0))
    hundredths = F.rint(clamped * 100)
    return (
        F.when(hundredths / 100 >= clamped, hundredths).otherwise(hundredths + 1) / 100
    )


def _count_drops_by_threshold(drops: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Count each cell's price drops at or above each `least_drop` threshold, as `deep_drops`.

    Drops and thresholds are both multiples of 0.01%, which bounds each window partition's size.
    """
    drop_rows = drops.select(
        *_CELL_KEYS, F.col("drop_percent").alias("least_drop"), F.lit(1).alias("drops")
    )
    threshold_rows = thresholds.select(
        *_CELL_KEYS, "least_drop", F.lit(0).alias("drops")
    )
    histogram = (
        drop_rows.union(threshold_rows)
        .groupBy(*_CELL_KEYS, "least_drop")
        .agg(F.sum("drops").alias("drops"))
    )
    cumulative_window = Window.partitionBy(*_CELL_KEYS).orderBy(F.desc("least_drop"))
    return histogram.withColumn("deep_drops", F.sum("drops").over(cumulative_window))


def saved_filter_alerts(
    filters: DataFrame, price_drops: DataFrame, digest_size: int = 5
) -> DataFrame:
    """Return each saved filter's largest matching price drops and its total match count."""

    def select_top_drops(df: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(F.desc("drop_percent"), "offer_url")
        ranked = df.withColumn("place", F.row_number().over(window))
        return ranked.filter(F.col("place") <= digest_size)

    offer_cols = ("offer_url", "previous_price", "current_price", "drop_percent")
    per_offer = min_row_per_key(
        price_drops,
        ["offer_url"],
        ["price_change_percent", "current_price", "previous_price", *SEGMENT],
    )
    per_offer = per_offer.withColumn("drop_percent", F.abs("price_change_percent"))
    cell_drops = _expand_filter_patterns(
        materialize(per_offer.select(*offer_cols, *SEGMENT))
    )

    # A filter's top N drops are always a subset of the top N drops of its cells.
    thresholds = filters.withColumn("least_drop", _min_drop_threshold())
    candidates = materialize(
        _join_filters_to_cells(
            thresholds, select_top_drops(cell_drops, *_CELL_KEYS), "inner"
        )
        .filter(F.col("drop_percent") >= F.col("least_drop"))
        .select("filter_id", *_CELL_KEYS, "least_drop", "place", *offer_cols)
    )
    matched_cells = candidates.filter(F.col("place") == 1)
    match_counts = (
        skew_aware_join(
            matched_cells,
            _count_drops_by_threshold(cell_drops, matched_cells),
            [*_CELL_KEYS, "least_drop"],
        )
        .groupBy("filter_id")
        .agg(F.sum("deep_drops").alias("total_matches"))
    )
    alerts = select_top_drops(candidates, "filter_id").join(match_counts, "filter_id")
    return alerts.select("filter_id", "place", *offer_cols, "total_matches")
