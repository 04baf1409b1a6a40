"""Near-duplicate vectors by cosine, compared only within cells of a spherical k-means."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.common import hashed_sample, materialize, read_corpus
from hostlens.llm.components import connected_components

MIN_COSINE = 0.95
SAMPLE_ROWS = 20_000
# Cells are sized by this many distinct vectors, up to a number that the sample can place.
CELL_ROWS = 1_000
MAX_CELLS = 2_048
# Larger cells are compared in blocks of this many vectors.
BLOCK_ROWS = 2_048

# Unit vectors travel as the bytes of their doubles, which takes no work for each component.
_ASSIGNED = "node long, copies long, size int, unit binary, home int, visits array<int>"


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale every row to length 1, first by its largest component so that squares stay finite."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_centres(vectors: np.ndarray, cells: int, turns: int = 10, seed: int = 0) -> np.ndarray:
    """Spherical k-means over unit vectors: unit centres close to their members."""
    centres = vectors[np.random.default_rng(seed).choice(len(vectors), cells, replace=False)]
    for _ in range(turns):
        sums = np.zeros_like(centres)
        np.add.at(sums, np.argmax(vectors @ centres.T, axis=1), vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    return centres


def distinct_vectors(table: DataFrame) -> DataFrame:
    """Every different vector that has a direction, with its smallest id and number of rows."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = table.where(F.col("vec_id").isNotNull() & finite & F.exists(x, lambda v: v != 0))
    return usable.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))


def _padded(embeddings: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(embeddings), width))
    for row, values in zip(out, embeddings):
        row[: len(values)] = values
    return out


def visited_cells(units: np.ndarray, centres: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and which cells it visits.

    Two linked vectors of different cells lie on either side of the plane
    midway between the centres, so one of them is within half their greatest
    distance of it. A vector visits every cell whose plane is that close.
    """
    near = units @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * (centres @ centres.T)))
    reach = np.sqrt(max(0, 2 - 2 * min_cosine)) / 2
    # The last term allows for rounding.
    return home, near.max(axis=1, keepdims=True) - near <= reach * apart[home] + 1e-7


def assign_cells(vectors: DataFrame, sample_rows: int = SAMPLE_ROWS, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Each vector's own cell (`home`) and all cells in which it is compared (`visits`).

    The centres are fitted on about `sample_rows` vectors.
    Shorter vectors are padded with zeros, and `size` keeps their length.
    """
    n, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    if not n:
        return vectors.sparkSession.createDataFrame([], _ASSIGNED)
    sample = hashed_sample(vectors, "node", sample_rows).select("embedding").toPandas()["embedding"]
    cells = min(1 + n // CELL_ROWS, MAX_CELLS, len(sample))
    centres = vectors.sparkSession.sparkContext.broadcast(fit_centres(unit_rows(_padded(sample, width)), cells))

    def assigned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                units = unit_rows(_padded(batch["embedding"], width))
                home, visited = visited_cells(units, centres.value, min_cosine)
                yield batch.assign(
                    size=batch["embedding"].map(len), unit=[u.tobytes() for u in units], home=home, visits=[np.flatnonzero(v) for v in visited]
                )[["node", "copies", "size", "unit", "home", "visits"]]

    return vectors.select("node", "copies", "embedding").mapInPandas(assigned, _ASSIGNED)


def _matrix(units: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(units)).reshape(len(units), -1)


def linked_pairs(residents: pd.DataFrame, guests: pd.DataFrame, cell: int, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the linked pairs of residents and guests that this cell counts.

    Two vectors of different cells can meet in both. The cell with the smaller
    number counts them, or else the only one where they meet.
    """
    linked = _matrix(residents["unit"]) @ _matrix(guests["unit"]).T >= min_cosine
    a, b = np.nonzero(linked & np.equal.outer(residents["size"].to_numpy(), guests["size"].to_numpy()))
    home, first, second = guests["home"].to_numpy()[b], residents["node"].to_numpy()[a], guests["node"].to_numpy()[b]
    # Only residents with a link need their visits looked up.
    linking, at = np.unique(a, return_inverse=True)
    visits = np.zeros((len(linking), MAX_CELLS), bool)
    for row, cells in zip(visits, residents["visits"].iloc[linking]):
        row[cells] = True
    counts = np.where(home == cell, first < second, (home > cell) | ~visits[at, home])
    return a[counts], b[counts]


def link_block(residents: pd.DataFrame, guests: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """For each linked vector of a block: the rows it links to, and the smallest vector its links lead to here."""
    if not len(residents) or not len(guests):
        return pd.DataFrame({"node": [], "links": [], "reaches": []}, dtype="int64")
    a, b = linked_pairs(residents, guests, int(residents["cell"].iat[0]), min_cosine)
    nodes, at = np.unique(np.concatenate([residents["node"].to_numpy()[a], guests["node"].to_numpy()[b]]), return_inverse=True)
    i, j = at[: len(a)], at[len(a) :]
    links = np.bincount(i, guests["copies"].to_numpy()[b], len(nodes)) + np.bincount(j, residents["copies"].to_numpy()[a], len(nodes))
    least = np.arange(len(nodes))
    while True:
        before = least.copy()
        np.minimum.at(least, i, least[j])
        np.minimum.at(least, j, least[i])
        if (before == least).all():
            return pd.DataFrame({"node": nodes, "links": links.astype("int64"), "reaches": nodes[least]})


def compare_cells(assigned: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Compare the residents of each cell with all vectors that visit it.

    A cell with more than BLOCK_ROWS vectors on a side is dealt out as blocks,
    each pair of blocks a group of its own. Returns `node`, `links`, `reaches`.
    """
    guests = assigned.withColumn("cell", F.explode("visits")).drop("visits")
    blocks = guests.groupBy("cell").agg(
        F.ceil(F.count_if(F.col("home") == F.col("cell")) / BLOCK_ROWS).cast("int").alias("resident_blocks"),
        F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("guest_blocks"),
    )

    keys = ["cell", "resident", "guest"]

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Put each row in one block of its side, once for every block of the other side."""
        spread = rows.join(F.broadcast(blocks), "cell").where("resident_blocks > 0")  # one row for each cell
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks").cast("long") - 1))
        placed = spread.withColumn(own, F.pmod(F.xxhash64("node"), F.col(f"{own}_blocks"))).withColumn(other, every)
        # Fresh column identities let two frames of one origin be grouped together.
        return placed.select(*(F.col(c).alias(c) for c in [*keys, *rows.drop("cell").columns]))

    residents = dealt(assigned.withColumn("cell", F.col("home")), "resident", "guest")
    return (
        residents.groupBy(*keys)
        .cogroup(dealt(guests, "guest", "resident").groupBy(*keys))
        .applyInPandas(lambda r, g: link_block(r, g, min_cosine), "node long, links long, reaches long")
    )


def near_duplicate_vectors(table: DataFrame, min_cosine: float = MIN_COSINE, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Link vectors whose cosine is at least `min_cosine` and group what the links connect.

    Returns one row per row of the table: `vec_id`, `n_links` (other rows linked
    directly), `component_id` (smallest id of the group) and `kept`, true for
    the one vector that stands for its group. Equal vectors are compared once.
    Null and zero vectors, those with null or non-finite components, and rows
    without an id link with nothing; nor do vectors of different lengths. Every
    link is found, and exact.
    """
    rows = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    distinct = materialize(distinct_vectors(rows), "distinct-vectors")
    found = materialize(compare_cells(materialize(assign_cells(distinct, sample_rows, min_cosine), "vector-cells"), min_cosine), "vector-links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("reaches").alias("b")))
    named = materialize(
        distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(groups, "node", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")),
        "vector-groups",
    )
    has_id = F.col("vec_id").isNotNull()
    return rows.join(named, "embedding", "left").select(
        "vec_id",
        F.when(has_id, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(has_id, F.coalesce("component_id", "vec_id")).alias("component_id"),
        F.when(has_id, F.coalesce("component_id", "vec_id")).eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return near_duplicate_vectors(read_corpus(spark, root, "embeddings"))
