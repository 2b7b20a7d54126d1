"""An exact k-nearest-neighbour join that avoids a cross join.

Both sides have a ``point``, an array of doubles with NaN for missing coordinates, and a zero-based ``group``, which
lets a few independent searches share the same jobs. Donors (the candidate neighbours) also have a ``donor`` struct,
whose fields break ties in field order. Query rows must be distinct. Each is returned with ``neighbours``: up to k
structs of distance and donor, nearest first. Queries with no donors in their group are dropped.

Donors are partitioned into spatial cells, and each query probes only the cells that could contain one of its
neighbours, as in Lu et al., "Efficient processing of k nearest neighbor joins using MapReduce" (VLDB 2012).
A broadcast k-d tree of bounded size defines the initial cells. Oversized cells are split recursively by coordinate,
through joins with tables of split points, so a cell stays oversized only if its points are identical.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnan,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    var_pop,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from dayloom.arrays import iter_slices, to_matrix
from dayloom.operators.kdtree import QUERIES_PER_BATCH, KdTree, Metric, PointIndex
from dayloom.operators.skew import attach, spread_groups
from dayloom.workspace import broadcast, checkpoint

# Number of points sampled per cell to build the initial k-d tree.
SAMPLE_PER_CELL = 32

_CELL_ROWS = (2048, 16_384)
_CELLS_PER_CORE = 8
_CELLS_PER_TASK = 64


@dataclass(frozen=True)
class NeighbourSearch:
    """A k-nearest-neighbour search with per-task size limits.

    Attributes:
        k: Number of neighbours to find.
        metric: Distance metric, see ``kdtree.Metric``.
        slack: Approximation tolerance; 0 gives exact results. Candidates that can't be nearer by a factor of
            ``1 + slack`` are pruned, so no neighbour's distance exceeds the true k-th distance by more than that
            factor (Arya et al., JACM 1998).
        cell_rows: Target number of donors per cell; by default derived from the table and cluster sizes.
        task_rows: Cells with more donors than this are split. Excess queries or identical donors are salted
            across tasks.
        map_cells: Maximum number of cells in the initial tree, which bounds its sample and broadcast sizes.
    """

    k: int
    metric: Metric
    slack: float = 0.0
    cell_rows: int | None = None
    task_rows: int = 65_536
    map_cells: int = 16_384

    def join(
        self, queries: DataFrame, donors: DataFrame, n_groups: int, n_axes: int
    ) -> DataFrame:
        """Return each query with its nearest ``neighbours``.

        The first pass searches the query's home cell, the one containing its point. The k-th distance there sets a
        search radius, and the second pass probes the other cells whose bounding box is within that radius.
        """
        df = checkpoint(
            _union_queries_and_donors(
                queries.withColumn("radius", lit(math.inf)), donors
            )
        )
        tree = self._draw_cells(df.filter(isnull("radius")), n_groups, n_axes)
        home_cell = _assign_cell(df.sparkSession, tree)
        assigned = checkpoint(df.withColumn("cell", home_cell))
        df, split_levels = self._halve_oversize(assigned, n_axes)
        home_results = self._keep_nearest(self._visit(df))
        if tree.n_nodes == n_groups and not split_levels:
            return home_results

        boxes = (
            assigned.filter(isnull("radius"))
            .groupBy("cell")
            .agg(*_bounding_box_aggs(n_axes))
            .toArrow()
        )
        tree.enclose(np.asarray(boxes[0]), to_matrix(boxes[1]), to_matrix(boxes[2]))
        home_results = checkpoint(home_results)
        radius = coalesce(get("neighbours", self.k - 1)["distance"], lit(math.inf))
        bounded_queries = home_results.withColumn("radius", radius).drop("neighbours")
        probes = self._route(bounded_queries, tree)
        if split_levels:
            home_probes = bounded_queries.withColumns(
                {"cell": home_cell, "is_home": lit(True)}
            )
            probes = self._descend(
                probes.withColumn("is_home", lit(False)).unionByName(home_probes),
                split_levels,
            )
        other_results = self._visit(
            _union_queries_and_donors(checkpoint(probes), df.filter(isnull("radius")))
        )
        return self._keep_nearest(home_results.unionByName(other_results))

    def kth_distances(self, points: DataFrame, n_groups: int, n_axes: int) -> DataFrame:
        """Self-join the points and return each distinct row with the ``distance`` to its k-th neighbour.

        A point is its own first neighbour, and points with fewer than k neighbours are dropped. Most are resolved
        in their home cell without materialising a neighbour list. Only duplicates and points whose radius reaches
        another cell need a second pass. Falls back to ``join`` if any cell needs splitting.
        """
        donor_struct = struct("group").alias("donor")
        columns = points.columns

        def select_kth_distance(results: DataFrame) -> DataFrame:
            distance = get("neighbours", self.k - 1)["distance"].alias("distance")
            return checkpoint(
                results.select(*columns, distance).filter(isnotnull("distance"))
            )

        tree = self._draw_cells(points, n_groups, n_axes)
        assigned = checkpoint(
            points.withColumn("cell", _assign_cell(points.sparkSession, tree))
        )
        boxes = (
            assigned.groupBy("cell")
            .agg(*_bounding_box_aggs(n_axes), count("*").alias("n_rows"))
            .toArrow()
        )
        if not len(boxes) or pc.max(boxes["n_rows"]).as_py() > self.task_rows:
            return select_kth_distance(
                self.join(
                    points,
                    points.select("group", "point", donor_struct),
                    n_groups,
                    n_axes,
                )
            )
        tree.enclose(
            np.asarray(boxes["cell"]), to_matrix(boxes["low"]), to_matrix(boxes["high"])
        )
        get_tree = broadcast(points.sparkSession, tree)
        k = self.k
        metric = self.metric
        slack = self.slack

        def search_home_cell(cell: pa.Table) -> pa.Table:
            coords = to_matrix(cell["point"])
            one_group = np.zeros(len(cell), int)
            radii = np.full(len(cell), math.inf)
            query_idx, _, distances = PointIndex(
                coords, one_group, max(k, 2), metric, slack
            ).nearest(coords, one_group, radii)
            is_kth = (
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
                == k - 1
            )
            radii[query_idx[is_kth]] = distances[is_kth]
            is_unresolved = np.isinf(radii) | (
                np.bincount(query_idx[distances == 0], minlength=len(cell)) > 1
            )
            local_tree = get_tree()
            groups = np.asarray(cell["group"])
            for idx in iter_slices(
                np.flatnonzero(~is_unresolved), 8 * QUERIES_PER_BATCH
            ):
                is_unresolved[
                    idx[
                        local_tree.reach(
                            coords[idx], groups[idx], radii[idx] / (1 + slack), metric
                        )[0]
                    ]
                ] = True
            return cell.append_column("radius", pa.array(radii)).append_column(
                "is_open", pa.array(is_unresolved)
            )

        schema = (
            StructType(list(assigned.schema))
            .add("radius", "double")
            .add("is_open", "boolean")
        )
        by_cell = spread_groups(assigned, ["cell"], len(boxes) // _CELLS_PER_TASK)
        home_results = checkpoint(by_cell.applyInArrow(search_home_cell, schema))
        resolved = home_results.filter(~col("is_open")).select(
            *columns, col("radius").alias("distance")
        )
        unresolved = home_results.filter("is_open").drop("is_open")
        probes = checkpoint(
            self._route(unresolved.drop("cell"), tree).unionByName(unresolved)
        )
        results = self._visit(
            _union_queries_and_donors(
                probes, assigned.select("group", "point", "cell", donor_struct)
            )
        )
        return resolved.union(select_kth_distance(self._keep_nearest(results)))

    def _halve_oversize(
        self, df: DataFrame, n_axes: int
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Split cells at the median of their highest-variance axis until each is small or has only identical donors.

        Returns the rows with their final cells, and one table per split level with each cell's split point and
        child cells (``halves``).
        """
        finished = []
        split_levels = []
        columns = df.columns
        while True:
            donors = df.filter(isnull("radius"))
            oversized = checkpoint(
                donors.groupBy("cell").count().filter(col("count") > self.task_rows)
            )
            if (
                oversized.isEmpty()
                or (
                    splits := checkpoint(
                        _find_median_splits(attach(donors, oversized, ["cell"]))
                    )
                ).isEmpty()
            ):
                return reduce(DataFrame.unionByName, finished, df), split_levels
            joined = checkpoint(
                attach(df, splits, ["cell"], "left").withColumn(
                    "half", _assign_child_cell()
                )
            )
            finished.append(joined.filter(isnull("axis")).select(*columns))
            split_rows = joined.filter(isnotnull("axis"))
            boxes = (
                split_rows.filter(isnull("radius"))
                .groupBy(*splits.columns, "half")
                .agg(*_bounding_box_aggs(n_axes))
            )
            children = collect_list(struct("half", "low", "high")).alias("halves")
            split_levels.append(
                checkpoint(boxes.groupBy(*splits.columns).agg(children))
            )
            df = split_rows.withColumn("cell", col("half")).select(*columns)

    def _descend(self, probes: DataFrame, split_levels: list[DataFrame]) -> DataFrame:
        """Route probes of split cells to the child cells within their radius, excluding the query's final home cell."""
        metric = self.metric
        approx_factor = 1 + self.slack
        finished = []
        columns = probes.columns

        @arrow_udf("double")
        def distance_to_box(point: pa.Array, low: pa.Array, high: pa.Array) -> pa.Array:
            coords, low, high = map(to_matrix, (point, low, high))
            low = np.where(np.isnan(high), -np.inf, low)
            high = np.where(np.isnan(high), np.inf, high)
            return pa.array(
                metric(np.maximum(np.maximum(low - coords, coords - high), 0))
            )

        for splits in split_levels:
            joined = checkpoint(attach(probes, splits, ["cell"], "left"))
            finished.append(joined.filter(isnull("axis")).select(*columns))
            children = joined.select("*", inline("halves"))
            children = children.filter(
                distance_to_box("point", "low", "high") <= col("radius") / approx_factor
            )
            updates = {
                "cell": col("half"),
                "is_home": col("is_home") & (col("half") == _assign_child_cell()),
            }
            probes = children.withColumns(updates).select(*columns)
        return (
            reduce(DataFrame.unionByName, finished, probes)
            .filter(~col("is_home"))
            .drop("is_home")
        )

    def _draw_cells(self, donors: DataFrame, n_groups: int, n_axes: int) -> KdTree:
        """Build the k-d tree from a sample of donors, so no cell is empty. Sampling doesn't affect the join result."""
        n_donors = donors.count()
        target_cell_rows = n_donors // (
            _CELLS_PER_CORE * donors.sparkSession.sparkContext.defaultParallelism
        )
        cell_rows = self.cell_rows or int(np.clip(target_cell_rows, *_CELL_ROWS))
        n_cells = min(n_donors // cell_rows + 1, self.map_cells)
        fraction = min(1.0, SAMPLE_PER_CELL * n_cells / max(n_donors, 1))
        sample = donors.select("point", "group").sample(fraction, seed=0).toArrow()
        points = (
            to_matrix(sample["point"]) if sample.num_rows else np.empty((0, n_axes))
        )
        return KdTree(
            points,
            np.asarray(sample["group"]),
            n_groups,
            3 * SAMPLE_PER_CELL // 2,
            self.k,
        )

    def _route(self, queries: DataFrame, tree: KdTree) -> DataFrame:
        """Replicate each query to every ``cell`` of the tree within its ``radius``, excluding its home cell."""
        get_tree = broadcast(queries.sparkSession, tree)
        metric = self.metric
        approx_factor = 1 + self.slack

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            local_tree = get_tree()
            for batch in batches:
                for chunk in iter_slices(batch, QUERIES_PER_BATCH):
                    points = to_matrix(chunk["point"])
                    radii = np.asarray(chunk["radius"]) / approx_factor
                    query_idx, cell_ids, _ = local_tree.reach(
                        points, np.asarray(chunk["group"]), radii, metric
                    )
                    yield chunk.take(query_idx).append_column(
                        "cell", pa.array(cell_ids)
                    )

        return queries.mapInArrow(
            route_batches, StructType(list(queries.schema)).add("cell", "long")
        )

    def _visit(self, df: DataFrame) -> DataFrame:
        """Find each query's neighbours in its ``cell`` and within its ``radius``; rows with a null radius are donors.

        In skewed cells, queries are salted by ``lane`` and donors by ``block``. Each (lane, block) pair is searched
        separately, so task size stays bounded regardless of skew.
        """
        salt_counts = df.groupBy("cell").agg(
            ceil(count("radius") / self.task_rows).alias("n_lanes"),
            ceil(count("donor") / self.task_rows).alias("n_blocks"),
        )
        query_schema = df.drop("cell", "radius", "donor").schema

        def salt_or_replicate(count_col: str, should_salt: Column) -> Column:
            salt = pmod(xxhash64(*query_schema.names, "donor"), count_col)
            return explode(
                when(should_salt, array(salt)).otherwise(
                    sequence(lit(0), col(count_col) - 1)
                )
            )

        active = attach(
            df,
            checkpoint(salt_counts.filter(least("n_lanes", "n_blocks") > 0)),
            ["cell"],
        )
        salted = active.withColumn(
            "lane", salt_or_replicate("n_lanes", isnotnull("radius"))
        )
        salted = salted.withColumn(
            "block", salt_or_replicate("n_blocks", isnull("radius"))
        ).drop("n_lanes", "n_blocks")
        neighbour_type = (
            StructType()
            .add("distance", "double")
            .add("donor", df.schema["donor"].dataType)
        )
        schema = StructType(list(query_schema)).add(
            "neighbours", ArrayType(neighbour_type)
        )
        search_params = self.k, self.metric, self.slack

        def search(table: pa.Table) -> pa.Table:
            queries, donors = (
                table.filter(pc.is_valid(table[column]))
                for column in ("radius", "donor")
            )
            return _search_block(queries, donors, *search_params).select(schema.names)

        return spread_groups(salted, ["cell", "lane", "block"]).applyInArrow(
            search, schema
        )

    def _keep_nearest(self, results: DataFrame) -> DataFrame:
        nearest = F.slice(sort_array(flatten(collect_list("neighbours"))), 1, self.k)
        return results.groupBy(*results.drop("neighbours").columns).agg(
            nearest.alias("neighbours")
        )


def _union_queries_and_donors(queries: DataFrame, donors: DataFrame) -> DataFrame:
    return queries.unionByName(donors, allowMissingColumns=True)


def _assign_cell(spark: SparkSession, tree: KdTree) -> Column:
    """Return the ID of the tree cell that contains each row's ``point``."""
    get_tree = broadcast(spark, tree)

    @arrow_udf("bigint")
    def locate_cell(point: pa.Array, group: pa.Array) -> pa.Array:
        return pa.array(get_tree().locate(to_matrix(point), np.asarray(group)))

    return locate_cell("point", "group")


def _bounding_box_aggs(n_axes: int) -> list[Column]:
    """Return aggregates for the corners of a bounding box. A missing coordinate makes ``high`` NaN."""
    axes = [col("point")[axis] for axis in range(n_axes)]
    return [
        array(*map(F.min, axes)).alias("low"),
        array(*map(F.max, axes)).alias("high"),
    ]


def _find_median_splits(donors: DataFrame) -> DataFrame:
    """For each ``cell`` whose donors differ, find an ``axis`` and a threshold ``cut`` that leave neither side empty."""
    values = donors.select("cell", posexplode("point").alias("axis", "value")).filter(
        ~isnan("value")
    )
    median = percentile_approx("value", 0.5, 100)
    max_value = F.max("value")
    candidates = (
        when(stat < max_value, stat) for stat in (median, avg("value"), F.min("value"))
    )
    axis_stats = values.groupBy("cell", "axis").agg(
        when(
            F.min("value") < max_value, greatest(coalesce(*candidates), F.min("value"))
        ).alias("cut"),
        var_pop("value").alias("spread"),
    )
    widest = F.max(struct("spread", "axis", "cut")).alias("widest")
    return (
        axis_stats.filter(isnotnull("cut"))
        .groupBy("cell")
        .agg(widest)
        .select("cell", "widest.axis", "widest.cut")
    )


def _assign_child_cell() -> Column:
    """Return a point's child cell ID after a split. A missing coordinate counts as above the threshold."""
    return xxhash64("cell", get("point", "axis") > col("cut"))


def _search_block(
    queries: pa.Table, donors: pa.Table, k: int, metric: Metric, slack: float
) -> pa.Table:
    """Run a local k-nearest-neighbour search over one task's donors and append ``neighbours`` to its queries."""
    fields = pa.Table.from_struct_array(donors["donor"])
    donors = donors.take(
        pc.sort_indices(fields, [(name, "ascending") for name in fields.column_names])
    )
    index = PointIndex(
        to_matrix(donors["point"]), np.zeros(len(donors), int), k, metric, slack
    )
    points = to_matrix(queries["point"])
    radii = np.asarray(queries["radius"])
    query_idx, donor_idx, distances = index.nearest(
        points, np.zeros(len(queries), int), radii
    )
    matches = [distances, donors["donor"].take(donor_idx).combine_chunks()]
    offsets = np.searchsorted(query_idx, np.arange(len(queries) + 1)).astype(np.int32)
    neighbours = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(matches, ["distance", "donor"])
    )
    return queries.append_column("neighbours", neighbours)
