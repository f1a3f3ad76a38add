"""Pure-Python reference implementation of the lineage rules, and helpers to build small edge logs."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from rootline import ROOT, UNDEFINED

EDGE_COLUMNS = "seq BIGINT, child_id STRING, parent_id STRING"
SHORT_IDS = {"R": ROOT, "U": UNDEFINED, "-": None}


def parse_edges(text: str, prefix: str = "") -> list[tuple]:
    """Parse ``"A R, B A"`` into edge updates starting at seq 1, prefixing each non-reserved ID."""
    pairs = (pair.split() for pair in text.split(", "))
    return [
        (seq, *(SHORT_IDS.get(name, prefix + name) for name in pair))
        for seq, pair in enumerate(pairs, 1)
    ]


def parse_lineages(text: str, prefix: str = "") -> dict[str, list[str]]:
    """Parse ``"A= B=A C=A,B"`` into a mapping from node ID to lineage."""
    pairs = (item.split("=") for item in text.split())
    return {
        prefix
        + node: [SHORT_IDS.get(name, prefix + name) for name in path.split(",") if name]
        for node, path in pairs
    }


def edge_log(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame([row[:3] for row in rows], EDGE_COLUMNS)


def collect_lineage_dict(lineage_df: DataFrame) -> dict[str, list[str]]:
    rows = lineage_df.select("id", "parents").collect()
    assert len({row["id"] for row in rows}) == len(rows)
    return dict(rows)


def generate_random_edge_log(
    seed: int, n_hierarchies: int, n_updates: int
) -> list[tuple]:
    """Generate interleaved updates for many small, disjoint hierarchies with frequent cycles and orphans."""
    rng = Random(seed)
    rows = []
    for seq in range(n_hierarchies * n_updates):
        hierarchy_id = rng.randrange(n_hierarchies)
        ids = [f"{hierarchy_id}.{i}" for i in range(3 + hierarchy_id % 6)]
        rows.append(
            (
                seq,
                rng.choice(ids),
                rng.choice(
                    [*ids * 4, f"{hierarchy_id}.missing", ROOT, UNDEFINED, None]
                ),
            )
        )
    return rows


def compute_lineages(rows: list[tuple]) -> dict[str, list[str]]:
    """Return each node's lineage after applying all updates."""
    parent_by_node, last_change_seq = {}, {}
    for seq, child, raw_parent in sorted({row[:3] for row in rows}):
        if child in (None, ROOT, UNDEFINED):
            continue
        new_parent = (
            ROOT
            if raw_parent is None
            else UNDEFINED if raw_parent == child else raw_parent
        )
        if parent_by_node.get(child, UNDEFINED) != new_parent:
            last_change_seq[child] = seq
        parent_by_node[child] = new_parent
        if new_parent not in (ROOT, UNDEFINED):
            parent_by_node.setdefault(new_parent, UNDEFINED)

    def resolve_lineage(node: str) -> list[str]:
        visited = []
        while node in parent_by_node and node not in visited:
            visited.append(node)
            node = parent_by_node[node]
        if node in visited:
            cycle_break_node = max(
                visited[visited.index(node) :], key=last_change_seq.get
            )
            visited = visited[: visited.index(cycle_break_node) + 1]
        return ([] if node == ROOT else [UNDEFINED]) + visited[:0:-1]

    return {node: resolve_lineage(node) for node in parent_by_node}
