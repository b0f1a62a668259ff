"""Exact Jaccard similarity self-join of documents, implemented as a metric-space join.

Regions are recursively partitioned around pivots, as described in ``voronoi``: by Spark while they
are too large for one task, and locally within a task after that.

Pivots cannot provide the initial partitioning, because unrelated texts are all at distance 1 from
each other and the triangle inequality prunes nothing. The initial regions are therefore the
connected components left by prefix filtering (see ``shingles``), which no similar pair can span.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.arrays import (
    to_list_array,
    list_hashes,
    list_offsets,
    lengths_to_offsets,
    run_offsets,
)
from ledgerspark.llm.documents import (
    KEY_COLUMNS,
    ROW_COLUMN,
    Findings,
    with_document_key,
)
from ledgerspark.llm.shingles import build_shingle_sets
from ledgerspark.llm.tasks import (
    Columns,
    map_cogroups,
    map_partitions,
    align_batches_by_key,
)
from ledgerspark.llm.voronoi import (
    NUM_PIVOTS,
    ShingleSets,
    assign_voronoi_partitions,
    find_spanning_edges,
)
from ledgerspark.llm.workspace import Workspace, get_process_workspace, temporary
from ledgerspark.operators.graphs import connected_components
from ledgerspark.operators.skew import skew_join

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Maximum number of members or shingles for a region to fit in one task.
TASK_MEMBERS = 1_000
SHINGLES_PER_TASK = 2_000_000

# A cell is split again only if it has at most this fraction of its parent's candidate pairs.
_PROGRESS_RATIO = 0.5
# If the home members fit in this many chunks, pairing each chunk with all its candidates
# replicates fewer rows than Voronoi windows would.
_FEW_PIECES = 2
_EDGES_PER_TASK = 1_000_000

# Members with the same ``group`` are known to be connected. ``pairs`` is the estimated number of
# candidate pairs in the parent region.
_MEMBER_COLUMNS = (
    "region",
    "home",
    "group",
    "pairs",
    "node",
    "size",
    "prefix",
    "crowd",
    "shingles",
)
_ASSIGNMENTS_DDL = (
    "region bigint, node bigint, cell int, windows array<int>, partners array<bigint>"
)


def _to_shingle_sets(rows: pa.Table | pa.RecordBatch) -> ShingleSets:
    shingles = rows["shingles"]
    return ShingleSets(
        list_hashes(shingles), list_offsets(shingles), rows["size"].to_numpy()
    )


def _place(
    threshold: Fraction, members: pa.Table, pivots: pa.Table
) -> Iterator[Columns]:
    """Compute each member's Voronoi cell, windows and similar pivots for one part of a region."""
    pivots = pivots.sort_by("node")
    member_sets = _to_shingle_sets(members)
    pivot_sets = _to_shingle_sets(pivots)
    comparisons = [
        member_sets.measure(pivot_sets[i], size, threshold)
        for i, size in enumerate(pivot_sets.sizes)
    ]
    distances, is_similar = zip(*comparisons, strict=True)
    cells, windows = assign_voronoi_partitions(distances, threshold)

    def mask_to_lists(mask: np.ndarray, labels: np.ndarray) -> pa.ListArray:
        return to_list_array(
            labels[np.nonzero(mask.T)[1]], lengths_to_offsets(mask.sum(axis=0))
        )

    yield {
        "region": members["region"],
        "node": members["node"],
        "cell": cells,
        "windows": mask_to_lists(windows, np.arange(len(windows))),
        "partners": mask_to_lists(np.array(is_similar), pivots["node"].to_numpy()),
    }


def _join_regions(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in align_batches_by_key(batches, "region"):
        nodes = batch["node"].to_numpy()
        groups = batch["group"].to_numpy()
        is_home = batch["home"].to_numpy(zero_copy_only=False)
        edges = []
        for start, end in pairwise(run_offsets(batch["region"].to_numpy())):
            shingle_sets = _to_shingle_sets(batch[start:end])
            region_edges = find_spanning_edges(
                shingle_sets, is_home[start:end], groups[start:end], threshold
            )
            edges += [(start + src, start + dst) for src, dst in region_edges]
        src, dst = nodes[np.array(edges, np.int64).reshape(-1, 2).T]
        yield {"one": src, "other": dst}


@dataclass(frozen=True)
class _SimilarityJoin:
    work: Workspace
    threshold: Fraction
    load: str

    def components(self, edges: DataFrame) -> DataFrame:
        edges, num_edges = self.work.save_counted(edges)
        return connected_components(edges.coalesce(num_edges // _EDGES_PER_TASK + 1))

    def islands(self, shingle_sets: DataFrame) -> DataFrame:
        """Build the initial regions from documents connected by shared prefix shingles."""
        prefixes = self.work.save(
            shingle_sets.selectExpr(
                "*", "posexplode(slice(shingles, 1, prefix)) as (place, shingle)"
            ).selectExpr("node", "shingle", "place < short_prefix as is_early")
        )
        hubs, num_hubs = self.work.save_counted(
            prefixes.groupBy("shingle")
            .agg(
                F.min("node").alias("hub"),
                F.expr("count(1) > 1 and any(is_early) as matters"),
            )
            .filter("matters")
            .drop("matters")
        )
        hub_edges = skew_join(prefixes, hubs, ["shingle"], num_hubs, "inner").filter(
            "node != hub"
        )
        regions = self.components(
            hub_edges.select("node", "hub").distinct()
        ).selectExpr(
            "node",
            "component as region",
            "true as home",
            "node as group",
            "double('inf') as pairs",
        )
        return (
            shingle_sets.filter("prefix > 0")
            .join(regions, "node")
            .select(*_MEMBER_COLUMNS)
        )

    def links(self, members: DataFrame) -> DataFrame:
        """Return enough similarity edges to connect all similar members of the given regions."""
        edge_dfs, small_dfs, oversized_dfs = [], [], []
        while True:
            members = self.work.save(members)
            regions, metrics = self.work.save_measured(
                self._weigh(members),
                **{flag: F.count_if(flag) for flag in ("divides", "is_stuck")},
            )
            with_stats = skew_join(
                members, regions, ["region"], metrics["rows"], "inner"
            )
            small_dfs.append(
                with_stats.filter("not (divides or is_stuck)").select(*_MEMBER_COLUMNS)
            )
            if metrics["is_stuck"]:
                oversized_dfs.append(with_stats.filter("is_stuck"))
            if not metrics["divides"]:
                break
            members = self._divide(
                self.work.save(with_stats.filter("divides")), regions, edge_dfs
            )
        if oversized_dfs:
            small_dfs.append(
                self._pair_pieces(
                    self.work.save(reduce(DataFrame.union, oversized_dfs))
                )
            )
        # Sort by node hash to randomize the order, since the first members become pivots.
        regions = reduce(DataFrame.union, small_dfs).repartition("region")
        regions = regions.sortWithinPartitions("region", F.xxhash64("node"))
        join_fn = partial(_join_regions, self.threshold)
        edge_dfs.append(map_partitions(regions, join_fn, "one bigint, other bigint"))
        return reduce(DataFrame.union, edge_dfs)

    def _weigh(self, members: DataFrame) -> DataFrame:
        """Compute size statistics and split decisions for regions that may have missing edges.

        ``parts`` is the number of tasks needed for all members, and ``pieces`` the number of
        half-task chunks needed for the home members. ``open_pairs`` estimates how many
        (home, member) pairs share a prefix shingle.
        """
        return (
            members.groupBy("region")
            .agg(
                F.expr(f"int(ceil(sum({self.load}))) as parts"),
                F.expr(
                    f"int(ceil(2 * sum({self.load}) filter (where home))) as pieces"
                ),
                F.expr("count(1) as members"),
                F.expr("count_if(home) as homes"),
                F.expr("sum(double(crowd)) filter (where home) as open_pairs"),
                F.expr("max(pairs) as pairs_before"),
                F.expr("min(group) != max(group) as is_open"),
            )
            .filter("homes > 0 and is_open")
            .withColumn(
                "open_pairs", F.expr("least(open_pairs, double(members) * homes)")
            )
            .withColumn(
                "shrank", F.expr(f"open_pairs <= {_PROGRESS_RATIO} * pairs_before")
            )
            .withColumn(
                "divides", F.expr(f"parts > 1 and shrank and pieces > {_FEW_PIECES}")
            )
            .withColumn("is_stuck", F.expr("parts > 1 and not divides"))
        )

    def _divide(
        self, members: DataFrame, regions: DataFrame, edge_dfs: list[DataFrame]
    ) -> DataFrame:
        """Split large regions into Voronoi cells and append the pivots' edges to ``edge_dfs``.

        Pivots are sampled from the home members, weighted by ``crowd``. This targets the clusters
        of near-duplicates that generate the most pairs, regardless of what else a region contains.
        """
        uniform = (F.shiftrightunsigned(F.xxhash64("region", "node"), 11) + 1) / 2**53
        sample_window = Window.partitionBy("region").orderBy(
            -F.ln(uniform) / F.col("crowd"), "node"
        )
        pivots = (
            members.filter("home")
            .withColumn("draw", F.row_number().over(sample_window))
            .filter(F.col("draw") <= NUM_PIVOTS)
            .withColumn("part", F.expr("explode(sequence(0, parts - 1))"))
        )
        salted_members = members.withColumn("part", F.expr("pmod(hash(node), parts)"))
        select_exprs = (
            "xxhash64(region, part) as part",
            "region",
            "node",
            "size",
            "shingles",
        )
        num_partitions = regions.filter("divides").agg(F.sum("parts")).first()[0]
        inputs = [df.selectExpr(*select_exprs) for df in (salted_members, pivots)]
        assign_fn = partial(_place, self.threshold)
        assignments = self.work.save(
            map_cogroups(*inputs, "part", num_partitions, assign_fn, _ASSIGNMENTS_DDL)
        )

        edge_dfs.append(
            assignments.selectExpr("node as one", "explode(partners) as other")
        )
        components = self.components(reduce(DataFrame.union, edge_dfs)).drop("size")
        assignments = self.work.save(
            assignments.join(components, "node", "left").withColumn(
                "group", F.nvl("component", "node")
            )
        )
        largest_groups, num_regions = self.work.save_counted(
            assignments.groupBy("region", "group")
            .count()
            .groupBy("region")
            .agg(F.max(F.struct("count", "group")).alias("largest"))
        )
        # As in the task-local join, members outside the largest group become the home members if
        # there are fewer of them.
        is_home_sql = (
            "if(members - largest.count < homes, group != largest.group, home)"
        )
        skip_split_sql = (
            f"2 * parts * (members - largest.count) <= {_FEW_PIECES} * members"
        )
        return (
            skew_join(assignments, largest_groups, ["region"], num_regions, "inner")
            .join(members.drop("group"), ["region", "node"])
            .withColumn("cell", F.expr(f"if({skip_split_sql}, 0, cell)"))
            .withColumn(
                "window", F.expr(f"explode(if({skip_split_sql}, array(0), windows))")
            )
            .withColumns(
                {
                    "region": F.xxhash64("region", "window"),
                    "home": F.expr(f"cell = window and {is_home_sql}"),
                    "pairs": F.col("open_pairs"),
                }
            )
            .select(*_MEMBER_COLUMNS)
        )

    def _pair_pieces(self, members: DataFrame) -> DataFrame:
        """Split large regions into task-sized ones where pivots are ineffective or unnecessary.

        Home members are hashed into chunks. Each chunk is paired with the members that share a
        prefix shingle with it, and is replicated to as many regions as those candidates require.
        """
        prefix_sql = "explode(slice(shingles, 1, prefix)) as shingle"
        home_members = members.filter("home").selectExpr(
            "*", "xxhash64(region, pmod(hash(node), pieces)) as piece"
        )
        chunk_prefixes, row_count = self.work.save_counted(
            home_members.selectExpr("region", "piece", prefix_sql).distinct()
        )
        member_prefixes = members.selectExpr("region", "node", prefix_sql)
        matches = skew_join(
            member_prefixes, chunk_prefixes, ["region", "shingle"], row_count, "inner"
        )
        candidates = self.work.save(
            matches.drop("shingle").distinct().join(members, ["region", "node"])
        )
        salt_counts, row_count = self.work.save_counted(
            candidates.groupBy("piece").agg(
                F.expr(f"int(ceil(2 * sum({self.load}))) as sittings")
            )
        )

        def assign_regions(rows: DataFrame, salt_sql: str, is_home: bool) -> DataFrame:
            return (
                skew_join(rows, salt_counts, ["piece"], row_count, "inner")
                .withColumn("sitting", F.expr(salt_sql))
                .withColumns(
                    {"region": F.xxhash64("piece", "sitting"), "home": F.lit(is_home)}
                )
                .select(*_MEMBER_COLUMNS)
            )

        replicated = assign_regions(
            home_members, "explode(sequence(0, sittings - 1))", is_home=True
        )
        return replicated.union(
            assign_regions(
                candidates, "pmod(hash(piece, node), sittings)", is_home=False
            )
        )


def _assign_components(
    rows: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return ``n_shingles``, the connected component and ``is_first`` for each keyed row."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle has at least one word, and the threshold is within (0, 1]"
        )
    spark = rows.sparkSession
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    with temporary(spark) as workspace:
        load_sql = (
            f"greatest(1D / {TASK_MEMBERS}, size(shingles) / {SHINGLES_PER_TASK}D)"
        )
        join = _SimilarityJoin(workspace, exact_threshold, load_sql)
        shingle_sets = build_shingle_sets(
            workspace, rows.drop(ROW_COLUMN), shingle_words, exact_threshold
        )
        components = join.components(join.links(join.islands(shingle_sets))).toDF(
            "node", "class", "members"
        )
        nodes = workspace.save(
            shingle_sets.select(*KEY_COLUMNS, "doc_id", "node", "size").join(
                components, "node", "left"
            )
        )
        representatives, num_components = workspace.save_counted(
            nodes.filter("class is not null")
            .groupBy("class")
            .agg(F.min(F.struct(*KEY_COLUMNS, "node", "doc_id")).alias("first"))
        )
        nodes = nodes.withColumn("class", F.nvl("class", "node"))
        clusters = skew_join(
            nodes, representatives, ["class"], num_components
        ).selectExpr(
            *KEY_COLUMNS,
            "doc_id",
            "bigint(size) as n_shingles",
            "if(first is null, doc_id, first.doc_id) as component_id",
            "nvl(members, 1) as component_size",
            "nvl(first.node = node, true) as is_first",
        )
        return get_process_workspace(spark).save(clusters)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is lowercased (A-Z only) and split into words on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle. For each row, returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id in its connected component),
    ``component_size`` (in rows) and ``is_first`` (true for exactly one row per component).

    Null or blank texts have no shingles and match nothing. Long texts are never truncated. The
    threshold is inclusive. Each row is a separate node, so duplicate rows match each other, while
    rows that only share an id may not. Null ids sort last, and ``component_id`` is null if all ids
    in the component are null. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_components(
        with_document_key(docs, id_col, text_col), shingle_words, threshold
    ).drop(*KEY_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the first row of each ``cluster_near_duplicates`` cluster, with all its columns.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    rows = with_document_key(docs, id_col, text_col)
    workspace = get_process_workspace(docs.sparkSession)
    clusters = _assign_components(rows, shingle_words, threshold)
    duplicate_keys = Findings.save(
        workspace, clusters.filter("not is_first").select(*KEY_COLUMNS).distinct()
    )
    tied_keys = Findings.save(
        workspace,
        duplicate_keys.attach_to(
            clusters.filter("is_first").select(*KEY_COLUMNS), "semi"
        ),
    )
    deduplicated = duplicate_keys.attach_to(rows, "anti").select(ROW_COLUMN)
    if tied_keys.rows:
        first_per_key = (
            tied_keys.attach_to(rows, "semi")
            .groupBy(*KEY_COLUMNS)
            .agg(F.first(ROW_COLUMN).alias(ROW_COLUMN))
        )
        deduplicated = deduplicated.union(first_per_key.select(ROW_COLUMN))
    return deduplicated.select(f"{ROW_COLUMN}.*")
