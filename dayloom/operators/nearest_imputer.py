"""k-NN imputation of missing daily measures from the most similar days (Troyanskaya et al., Bioinformatics 2001).

The ``compared`` columns are not scaled, and must include the columns to impute and at least one column without nulls.
The distance is sqrt(p / m * sum of squared differences), where the sum covers the m of p columns that are non-null on
both days. Imputed values are never used to impute other values.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from dayloom.operators.kdtree import PointIndex
from dayloom.operators.neighbours import NeighbourSearch
from dayloom.operators.skew import attach
from dayloom.spec import DATE, DAY_KEY, PERSON
from dayloom.workspace import checkpoint

N_DONORS = 5

_BATCH_ROWS = 2000


def distance_with_gaps(differences: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance, scaled up to account for missing coordinates."""
    missing = np.isnan(differences)
    zero_filled = np.where(missing, 0.0, differences)
    n_axes = differences.shape[1]
    n_shared = np.maximum(n_axes - missing.sum(axis=1), 1)
    return np.sqrt(n_axes / n_shared * np.einsum("ij,ij->i", zero_filled, zero_filled))


def distance_to_six_decimals(differences: np.ndarray) -> np.ndarray:
    """Round ``distance_with_gaps`` to six decimals so that equidistant donors tie regardless of summation order."""
    return distance_with_gaps(differences).round(6)


EXACT_SEARCH = NeighbourSearch(N_DONORS, distance_to_six_decimals)


def find_donors(
    days: DataFrame,
    columns: Sequence[str],
    compared: Sequence[str],
    search: NeighbourSearch = EXACT_SEARCH,
) -> DataFrame:
    """Return ``measure_name``, ``neighbours`` and ``filled_value`` for each null in ``columns`` that has donors."""
    exploded = days.select(
        *DAY_KEY, *compared, posexplode(array(*columns)).alias("group", "value")
    )
    # Exclude the column being imputed from the distance.
    masked = exploded.withColumns(
        {name: when(col("group") != i, col(name)) for i, name in enumerate(columns)}
    )
    point = array(*(coalesce(name, lit(float("nan"))) for name in compared))
    points = masked.select(*DAY_KEY, "group", "value", point.alias("point"))
    missing = points.filter(isnull("value")).drop("value")

    # Days with identical measures, such as those with the phone off, can make up a large part of the table.
    # Deduplicate the queries and keep only the first k identical donors, since later ones can never be selected.
    # The hash only speeds up the sort.
    dedup_window = Window.partitionBy(xxhash64("point"), "group", "point").orderBy(
        *DAY_KEY
    )
    observed = points.filter(isnotnull("value")).withColumn(
        "copy_no", row_number().over(dedup_window)
    )
    donor = struct(*DAY_KEY, "value").alias("donor")
    donors = observed.filter(col("copy_no") <= search.k).select("group", "point", donor)
    neighbours = search.join(
        missing.select("group", "point").distinct(), donors, len(columns), len(compared)
    )

    total = aggregate(
        "neighbours.donor.value", lit(0.0), lambda acc, value: acc + value
    )
    return attach(missing, checkpoint(neighbours), ["group", "point"]).select(
        *DAY_KEY,
        get(lit(list(columns)), "group").alias("measure_name"),
        "neighbours",
        (total / size("neighbours")).alias("filled_value"),
    )


def fill_from_nearest(
    days: DataFrame,
    columns: Sequence[str],
    compared: Sequence[str],
    search: NeighbourSearch = EXACT_SEARCH,
) -> DataFrame:
    """Impute ``columns`` from the nearest days of any person, breaking ties by lowest person ID, then earliest date."""
    fill_values = (
        find_donors(days, columns, compared, search)
        .groupBy(*DAY_KEY)
        .agg(
            *(
                F.max(when(col("measure_name") == name, col("filled_value"))).alias(
                    f"fill_{name}"
                )
                for name in columns
            )
        )
    )
    imputed_columns = {name: coalesce(name, f"fill_{name}") for name in columns}
    return (
        days.join(fill_values, list(DAY_KEY), "left")
        .withColumns(imputed_columns)
        .select(*days.columns)
    )


def fill_from_own_days(
    days: DataFrame, columns: Sequence[str], compared: Sequence[str]
) -> DataFrame:
    """Impute ``columns`` from the same person's most similar days, falling back to the global mean.

    Ties go to the earlier date. Rows per person are bounded by the date range, so people are hashed into small
    buckets and one shuffle sends each bucket to a single task.
    """

    def impute_bucket(table: pa.Table) -> pa.Table:
        table = table.sort_by(DATE)
        person_idx = np.asarray(pc.index_in(table[PERSON], pc.unique(table[PERSON])))
        points = np.column_stack([np.asarray(table[name]) for name in compared])
        for name in columns:
            masked_points = np.where(np.equal(compared, name), np.nan, points)
            imputed = _impute_within_groups(
                np.asarray(table[name]), masked_points, person_idx
            )
            table = table.set_column(
                table.column_names.index(name),
                name,
                pa.array(imputed, mask=np.isnan(imputed)),
            )
        return table.drop_columns("bundle")

    n_days, *means = days.agg(count("*"), *map(avg, columns)).first()
    bucketed = days.withColumn(
        "bundle", pmod(xxhash64(PERSON), lit(n_days // _BATCH_ROWS + 1))
    )
    imputed_days = bucketed.groupBy("bundle").applyInArrow(impute_bucket, days.schema)
    return imputed_days.withColumns(
        {name: coalesce(name, lit(mean)) for name, mean in zip(columns, means)}
    )


def _impute_within_groups(
    values: np.ndarray, points: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    observed = ~np.isnan(values)
    imputed = values.copy()
    imputable = ~observed & np.isin(groups, groups[observed])
    if imputable.any():
        index = PointIndex(
            points[observed], groups[observed], N_DONORS, distance_to_six_decimals
        )
        query_idx, donor_idx, _ = index.nearest(
            points[imputable], groups[imputable], np.full(imputable.sum(), np.inf)
        )
        imputed[imputable] = np.bincount(
            query_idx, values[observed][donor_idx]
        ) / np.bincount(query_idx)
    return imputed
